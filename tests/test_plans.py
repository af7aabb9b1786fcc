"""The physical plans keep the shape the design relies on at scale."""

import os
import re

from moodtide.operators import matching, prediction, transitions, vocabulary
from moodtide.plans import cloud, inputs, posts_reports
from tests.tables import at, post, write_tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_broadcasts_lexicon_and_stays_in_jvm(spark, sf001):
    text = plan_text(cloud.sentiment_cloud(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "Python" not in text and "ArrowEval" not in text


def test_flagship_prunes_post_columns(spark, sf001):
    text = plan_text(cloud.sentiment_cloud(spark, sf001))
    assert "ReadSchema: struct<created_at:timestamp,arrived_at:timestamp,text:string>" in text


def test_partial_aggregation_before_first_shuffle(spark, sf001):
    text = plan_text(posts_reports.match_feelings(spark, sf001).groupBy("feel").count())
    assert "partial_count" in text


def test_time_slice_reads_only_its_posts(spark, sf001):
    plan = cloud.time_slice(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(created_at" in plan and "LessThan(created_at" in plan

def test_top_k_limits_groups_before_shuffle(spark, sf001):
    from moodtide.plans import audience_reports
    text = plan_text(audience_reports.top_authors_per_feeling(spark, sf001))
    assert "WindowGroupLimit" in text


def small_table(spark, tmp_path):
    rows = [post(i, f"sunny gloomy word{i} meh", at(7 * i), at(7 * i + 1), author=i % 3) for i in range(12)]
    data = write_tables(spark, str(tmp_path / "tables"), rows)
    return inputs.posts(spark, data), inputs.lexicon(spark, data)


def test_posts_to_learn_from_are_shuffled_once(spark, tmp_path):
    text = plan_text(prediction.posts_with_terms(*small_table(spark, tmp_path)))
    assert text.count("Exchange hashpartitioning") == 1


def test_labelling_shares_posts_among_tasks_by_their_number(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(matching, "POSTS_PER_TASK", 2)
    assert transitions.labelled_posts(*small_table(spark, tmp_path)).rdd.getNumPartitions() == 7


def test_unlisted_terms_are_paired_in_one_pass(spark, tmp_path):
    text = plan_text(vocabulary.unlisted_term_feelings(*small_table(spark, tmp_path)))
    # Once for the pairs and once for the feelings' own counts.
    assert text.count("Generate posexplode") == 2

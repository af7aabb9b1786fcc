"""The small steps the reports are built from, on hand-built rows."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from moodtide.functions.calendar import calendar_parts
from moodtide.functions.text import fold_case, lookup_term, strip_hashtag
from moodtide.operators import report as R
from moodtide.operators.matching import drop_empty_terms
from moodtide.sources.posts import POSTS_SCHEMA, read_posts

T0 = datetime(2024, 2, 29, 20, 0, 0, tzinfo=timezone.utc)
LOG_SCHEMA = "feel string, weight int, year int, month int, day int, hour int, written_at timestamp, batch_id long"


def test_term_normalization_strips_one_hash_and_folds_case(spark):
    df = spark.createDataFrame([("##Sunny",), ("#",), ("ÉTÉ",), ("plain",), (None,)], "token string")
    rows = df.select(
        strip_hashtag(F.col("token")).alias("s"), fold_case(F.col("token")).alias("f"),
        lookup_term(F.col("token")).alias("t"),
    ).collect()
    assert [(r.s, r.f, r.t) for r in rows] == [
        ("#Sunny", "##sunny", "#sunny"), ("", "#", ""), ("ÉTÉ", "été", "été"),
        ("plain", "plain", "plain"), (None, None, None),
    ]


def test_drop_empty_terms_keeps_null_out_and_words_in(spark):
    df = spark.createDataFrame([("a",), ("",), (None,)], "term string")
    assert [r.term for r in drop_empty_terms(df).collect()] == ["a"]


def test_calendar_parts_in_utc_and_in_another_zone(spark):
    df = spark.createDataFrame([(T0,), (T0 + timedelta(hours=3, minutes=59),)], "created_at timestamp")
    utc = [(r.year, r.month, r.day, r.hour) for r in calendar_parts(df).orderBy("created_at").collect()]
    assert utc == [(2024, 2, 29, 20), (2024, 2, 29, 23)]
    # Kolkata is UTC+05:30, so both instants fall on the next day there.
    ist = [(r.year, r.month, r.day, r.hour) for r in calendar_parts(df, tz="Asia/Kolkata").orderBy("created_at").collect()]
    assert ist == [(2024, 3, 1, 1), (2024, 3, 1, 5)]


def test_project_weights_keeps_hour_rows_until_totalled(spark):
    counts = spark.createDataFrame(
        [(T0, "joy", 2024, 2, 29, 19, 3), (T0, "joy", 2024, 2, 29, 20, 4), (T0, "sad", 2024, 2, 29, 20, 1)],
        "tick timestamp, feel string, year int, month int, day int, hour int, weight long",
    )
    projected = R.project_weights(counts)
    assert projected.columns == ["tick", "feel", "weight"]
    assert projected.count() == 3
    totals = {r.feel: r.weight for r in R.feeling_totals(projected, by=("tick",)).collect()}
    assert totals == {"joy": 7, "sad": 1}


def test_rank_feelings_breaks_ties_by_name(spark):
    w = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 0)], "feel string, weight long")
    ranks = {r.feel: r.rank for r in R.rank_feelings(w).collect()}
    assert ranks == {"c": 1, "a": 2, "b": 3, "d": 4}


def test_retyped_post_id_fails_with_its_name(spark, tmp_path):
    path = str(tmp_path / "posts.parquet")
    posts = spark.createDataFrame([], POSTS_SCHEMA)
    posts.withColumn("post_id", F.col("post_id").cast("int")).write.parquet(path)
    with pytest.raises(ValueError, match="'post_id' has type int"):
        read_posts(spark, path)

"""Purging deleted posts, on posts and notices made up for these tests."""

import json
import os
from collections import Counter

from moodtide.operators import purge
from moodtide.operators.counts import hourly_counts
from moodtide.operators.hourly_store import read_hourly_table
from moodtide.operators.matching import match_feelings
from moodtide.plans import inputs
from tests.tables import at, post, write_tables


def files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_purge_rewrites_only_the_hours_concerned(spark, tmp_path):
    # Post 3 is alone in its hour and day; post 4 is in another hour than the deleted ones.
    posts = [post(1, "sunny meh", at(0)), post(1, "sunny meh", at(0), at(5)), post(2, "gloomy", at(10)),
             post(3, "meh meh", at(90_000)), post(4, "blue", at(9000)), post(5, None, at(20))]
    data = write_tables(spark, str(tmp_path / "tables"), posts)
    lexicon = inputs.lexicon(spark, data)
    stored, hourly = str(tmp_path / "posts"), str(tmp_path / "hourly")
    purge.write_posts(inputs.posts(spark, data), stored)
    purge.write_hourly_table(hourly_counts(match_feelings(inputs.posts(spark, data), lexicon)), hourly)
    before = files(stored)
    ids = spark.createDataFrame([(1,), (3,), (5,), (77,)], "post_id long")
    got = purge.purge_posts(ids, stored, hourly, lexicon)
    assert {tuple(r) for r in got.collect()} == {(1, 2, 4), (3, 1, 2), (5, 1, 0), (77, 0, 0)}
    left = purge.read_stored_posts(spark, stored)
    assert sorted(r.post_id for r in left.collect()) == [2, 4]
    untouched = {f for f in before if f"created_hour={int(at(9000).timestamp()) // 3600}/" in f}
    assert untouched and untouched <= files(stored)
    want = Counter((r.feel, r.day, r.hour) for r in match_feelings(left, lexicon).collect())
    assert {(r.feel, r.day, r.hour): r.weight for r in read_hourly_table(spark, hourly).collect()} == want

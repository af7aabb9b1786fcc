"""The live system over small post and message files made up for these tests."""

import json

import pytest
from moodtide.plans import cloud, inputs, store_reports
from moodtide.sources.posts import POSTS_SCHEMA
from tests.tables import at, post

# The oldest posts land last, one of them with a feeling that the others lack.
WAVES = [
    [post(4, "blue gloomy meh", at(7200), at(7205)), post(5, "Chuffed", at(7230), at(7231))],
    [post(6, "nothing to match", at(9000), at(9001))],
    [post(7, "meh", at(11000), at(11001)), post(4, "blue gloomy meh", at(7200), at(7240))],
    [post(1, "sunny gloomy", at(0), at(1)), post(3, "#SUNNY sunny", at(20), None), post(8, None, at(5), at(6))],
]


def land(spark, rows, folder, schema=POSTS_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_second_backfill_adds_nothing(spark, tmp_path, sf001):
    repairs = str(tmp_path / "repairs")
    added = store_reports.backfill_weight_log(spark, sf001, repairs)
    assert added.count() > 0
    assert store_reports.backfill_weight_log(spark, sf001, repairs).count() == 0
    assert added.count() > 0

"""Intermediate tables of the document jobs."""

import time

import pyarrow as pa
from pyspark.sql import functions as F

from moodtide.llm.corpus import ARROW_ROWS, REMOVE_SHUFFLES, stored


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_storing_a_table_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(REMOVE_SHUFFLES)
    rows = stored(spark.range(1000).repartition(3, "id"), "test-rows")
    until = time.time() + 10
    while (left := shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.1)
    assert not left
    assert rows.count() == 1000
    assert spark.conf.get(REMOVE_SHUFFLES) == setting


def test_python_functions_get_as_few_rows_as_asked(spark):
    @F.arrow_udf("int")
    def rows_at_once(ids: pa.Array) -> pa.Array:
        return pa.array([len(ids)] * len(ids), pa.int32())

    setting = spark.conf.get(ARROW_ROWS)
    sizes = spark.range(0, 1000, 1, 1).select(rows_at_once("id").alias("n"))
    assert {r.n for r in stored(sizes, "test-batches", 100).collect()} == {100}
    assert spark.conf.get(ARROW_ROWS) == setting

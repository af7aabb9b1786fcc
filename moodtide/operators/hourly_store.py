"""The hourly feeling table on storage: partitioned by UTC creation day so a
date filter reads only its day's files, rewritten a day at a time, and
kept current by merging new loads of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOURLY_COLUMNS = ["feel", "year", "month", "day", "hour", "weight"]
DAY_PARTITIONS = ["year", "month", "day"]
# Stated, not inferred: a table without rows has no file to infer it from.
STORED_SCHEMA = "feel string, hour int, weight bigint, year int, month int, day int"


def write_hourly_table(counts: DataFrame, path: str) -> None:
    """Write hourly counts partitioned by year, month and day.  Only the
    days present in ``counts`` are replaced; other days stay as they are."""
    (counts.select(*HOURLY_COLUMNS).repartition(*DAY_PARTITIONS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*DAY_PARTITIONS).parquet(path))


def read_hourly_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(path).select(*HOURLY_COLUMNS)


def slice_hours(hourly: DataFrame, year: int, month: int, day: int, from_hour: int) -> DataFrame:
    """One day's rows from ``from_hour`` onward; on a stored table the day
    filter prunes partitions and the hour filter is pushed to the scan."""
    return hourly.where(
        (F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day) & (F.col("hour") >= from_hour)
    )


def merge_load(counts: DataFrame, path: str, load_id: str) -> None:
    """Merge one load's hourly counts into the table at ``path``.

    Each load is stored under its own ``load_id`` partition and the table
    is read as the sum over loads, so adding to an existing key and
    inserting a new one are the same operation.  Writing a load replaces all
    that it stored before, so a corrected load may also have fewer days, and
    running the same load again leaves the table as it was.
    """
    rows = counts.select(*HOURLY_COLUMNS)
    # A row without a feeling makes sure that a load without rows replaces the earlier one too.
    marker = counts.sparkSession.range(1).select(*[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in HOURLY_COLUMNS])
    (rows.repartition(*DAY_PARTITIONS).union(marker).withColumn("load_id", F.lit(load_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("load_id").parquet(path))


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The merged table: weights summed over all loads per (feel, hour key)."""
    rows = spark.read.schema(f"{STORED_SCHEMA}, load_id string").parquet(path).where(F.col("feel").isNotNull())
    return rows.groupBy("feel", "year", "month", "day", "hour").agg(F.sum("weight").cast("long").alias("weight"))

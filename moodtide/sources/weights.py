"""The weight log: every write of a feeling's windowed weight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from moodtide.sources.tables import read_checked

WEIGHT_LOG_SCHEMA = StructType(
    [
        StructField("feel", StringType()),
        StructField("weight", LongType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
        StructField("hour", IntegerType()),
        StructField("written_at", TimestampType()),
        StructField("batch_id", LongType()),
    ]
)


def read_weight_log(spark: SparkSession, path: str) -> DataFrame:
    return read_checked(spark, path, WEIGHT_LOG_SCHEMA, "weight_log")

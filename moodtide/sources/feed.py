"""Snapshots queued for dashboard subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from moodtide.sources.tables import read_checked

FEED_SCHEMA = StructType(
    [
        StructField("client_id", LongType()),
        StructField("tick", TimestampType()),
        StructField("enqueued_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)


def read_subscriber_feed(spark: SparkSession, path: str) -> DataFrame:
    return read_checked(spark, path, FEED_SCHEMA, "subscriber_feed")

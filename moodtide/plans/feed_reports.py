"""Subscriber queues of published snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtide.operators import feed as Q
from moodtide.plans import inputs


def recent_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber's newest 50 snapshots."""
    return Q.recent_snapshots(inputs.feed(spark, data_dir))


def feed_payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queued payloads unpacked into one row per feeling."""
    return Q.parse_payloads(inputs.feed(spark, data_dir))


def client_backlog_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber: snapshots queued, dropped by the bound, worst delay."""
    return Q.backlog_depth(inputs.feed(spark, data_dir))

"""Subscriber queues: what each dashboard client has waiting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.config import BACKLOG_LIMIT, MICROS

_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def distinct_snapshots(feed: DataFrame) -> DataFrame:
    """One row per (client_id, tick); copies queued again carry the same payload."""
    return feed.groupBy("client_id", "tick").agg(F.min("payload").alias("payload"))


def recent_snapshots(feed: DataFrame, n: int = BACKLOG_LIMIT) -> DataFrame:
    """Each client's newest ``n`` snapshots, ``pos`` 1 for the newest.

    The row-number filter lets Spark keep only the top ``n`` per client in
    every partition before the shuffle, so a client holding a large share
    of the feed never sends more than ``n`` rows per partition.
    """
    w = Window.partitionBy("client_id").orderBy(F.col("tick").desc())
    ranked = distinct_snapshots(feed).withColumn("pos", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("pos") <= n).select("client_id", "tick", "pos", "payload")


def parse_payloads(feed: DataFrame) -> DataFrame:
    """One row per entry of each distinct snapshot's payload:
    ``client_id, tick, pos`` (from 1), ``feel, size``.  A payload that is not
    an array of objects with a string ``text`` and an integer ``size`` gives
    no rows, nor does ``[]``."""
    snaps = distinct_snapshots(feed).select("client_id", "tick", F.try_parse_json("payload").alias("v"))
    items = F.try_variant_get(F.col("v"), "$", "array<variant>")

    def well_formed(e):
        text_kind = F.schema_of_variant(F.try_variant_get(e, "$.text", "variant"))
        size_kind = F.schema_of_variant(F.try_variant_get(e, "$.size", "variant"))
        return F.coalesce((text_kind == "STRING") & size_kind.isin(_INTEGER_KINDS), F.lit(False))

    ok = snaps.select("client_id", "tick", items.alias("items")).where(
        F.col("items").isNotNull() & F.forall("items", well_formed)
    )
    entries = ok.select("client_id", "tick", F.posexplode("items").alias("i", "e"))
    return entries.select(
        "client_id",
        "tick",
        (F.col("i") + 1).cast("int").alias("pos"),
        F.try_variant_get(F.col("e"), "$.text", "string").alias("feel"),
        F.try_variant_get(F.col("e"), "$.size", "int").alias("size"),
    )


def backlog_depth(feed: DataFrame, n: int = BACKLOG_LIMIT) -> DataFrame:
    """Per client: distinct ticks queued, how many the ``n``-item bound
    drops, first and last tick, and the worst queueing delay in seconds."""
    per_tick = feed.groupBy("client_id", "tick").agg(F.max(F.unix_micros("enqueued_at") - F.unix_micros("tick")).alias("d"))
    agg = per_tick.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.min("tick").alias("first_tick"),
        F.max("tick").alias("last_tick"),
        F.max("d").alias("d"),
    )
    return agg.select(
        "client_id",
        "ticks",
        F.greatest(F.col("ticks") - n, F.lit(0)).cast("long").alias("dropped"),
        "first_tick",
        "last_tick",
        (F.col("d") / F.lit(float(MICROS))).alias("max_delay_s"),
    )

"""The weight store as its readers see it, and its upkeep."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.config import run_folder
from moodtide.operators import store as S
from moodtide.operators.counts import sliding_zero_filled, tumbling_counts
from moodtide.operators.versioned import VersionedTable
from moodtide.plans import inputs
from moodtide.streaming.tables import make_folder


def upsert_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feeling's weight from its latest write, with no expiry."""
    return S.upsert_weights(inputs.weight_log(spark, data_dir))


def expire_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each feeling's last write expires, and whether it is visible now."""
    return S.expire_weights(inputs.weight_log(spark, data_dir))


def current_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feeling's latest unexpired weight."""
    return S.current_weights(inputs.weight_log(spark, data_dir))


def publish_snapshots(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The JSON snapshot a dashboard receives at every 10 s tick, written to
    the snapshot table (under the checkpoint folder unless ``out`` is
    given) and read back as consumers see it."""
    path = out or run_folder(spark, "snapshots")
    S.write_snapshots(S.publish_snapshots(inputs.weight_log(spark, data_dir)), path)
    return S.read_snapshots(spark, path)


def ttl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods when the live store was empty."""
    return S.ttl_gaps(inputs.weight_log(spark, data_dir))


def retried_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight-log batches written more than once."""
    return S.retried_batches(inputs.weight_log(spark, data_dir))


def weight_log_compaction(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Copy the weight log into a versioned store, compact it in place and
    read the compacted version back.

    The compacted rows become a new version of the store that readers only
    see once it is completely written.
    """
    table = VersionedTable(spark, store or run_folder(spark, "weight_store"))
    table.commit(inputs.weight_log(spark, data_dir))
    table.commit(S.compact_log(table.read()))
    return table.read()


def backfill_weight_log(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Repair the weight log after an outage: recount every 10 s tick without a
    write from the posts, and append those weights.

    The log consists of the given table and of the repairs under ``store`` (a
    new folder unless given), one folder per run. Returns what this run added;
    another run over the same ``store`` finds nothing to add.
    """
    repairs = store or run_folder(spark, "weight_repairs")
    make_folder(spark, repairs)
    log = inputs.weight_log(spark, data_dir)
    repaired = spark.read.schema(log.schema).option("recursiveFileLookup", True).parquet(repairs)
    counts = tumbling_counts(inputs.mentions(spark, data_dir), ("feel",))
    weights = sliding_zero_filled(counts, ("feel",), idle_ticks=0)
    added = f"{repairs}/{uuid.uuid4().hex}"
    S.missing_writes(weights, log.unionByName(repaired)).write.parquet(added)
    return spark.read.schema(log.schema).parquet(added).select(F.col("written_at").alias("tick"), "feel", "weight")

"""The report job on a stream: as new weight-log files land, publish one
snapshot for every tick up to the newest write, never skipping a tick and
never publishing one twice.

Each micro-batch only tells the job how far the log has advanced; the
snapshots themselves are computed from the stored log, read with a filter
on ``written_at`` (pushed to the scan) covering the new ticks and the time
to live before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.config import TICK_SECONDS, TTL_SECONDS
from moodtide.operators.store import first_tick_at_or_after, snapshots_between
from moodtide.sources.weights import WEIGHT_LOG_SCHEMA
from moodtide.streaming.tables import latest_before, write_batch


class SnapshotPublisher:
    def __init__(self, log_path: str, out: str, tick_seconds: int = TICK_SECONDS, ttl_seconds: int = TTL_SECONDS):
        self.log_path = log_path
        self.out = out.rstrip("/")
        self.progress = f"{self.out}_progress"
        self.tick = tick_seconds
        self.ttl = ttl_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = batch.agg(F.max("written_at")).first()[0]
        if newest is None:
            return
        prev = latest_before(spark, self.progress, batch_id)
        hi = batch.agg(first_tick_at_or_after(F.max("written_at"), self.tick)).first()[0]
        if prev is not None:
            lo = prev.agg(F.max("published_s")).first()[0] + self.tick
        else:
            log = spark.read.schema(WEIGHT_LOG_SCHEMA).parquet(self.log_path)
            lo = log.agg(first_tick_at_or_after(F.min("written_at"), self.tick)).first()[0]
        if hi < lo:
            return
        log = spark.read.schema(WEIGHT_LOG_SCHEMA).parquet(self.log_path).where(
            F.col("written_at") > F.timestamp_seconds(F.lit(lo - self.ttl))
        ).where(F.col("written_at") <= F.timestamp_seconds(F.lit(hi)))
        snaps = snapshots_between(log, F.lit(lo), F.lit(hi), self.tick, self.ttl)
        write_batch(snaps, self.out, batch_id)
        write_batch(spark.range(1).select(F.lit(hi).cast("long").alias("published_s")), self.progress, batch_id)


def report_stream(spark: SparkSession, log_path: str, out: str, checkpoint: str, available_now: bool = False,
                  processing_time: str = "10 seconds"):
    """Start publishing snapshots for weight-log files landing in ``log_path``."""
    log = spark.readStream.schema(WEIGHT_LOG_SCHEMA).parquet(log_path)
    w = log.writeStream.foreachBatch(SnapshotPublisher(log_path, out)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def read_published(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select("tick", "payload")

"""First arrivals only: deduplicating posts on a stream and ingesting raw
messages into a posts table.

The post stream keeps the ids it has seen in its checkpointed state, and nothing
else of a post. The message stream writes two tables from one parse. It keeps,
per post id, the earliest copy in the micro-batch, then drops ids already
written by earlier batches, of which only the id column is read.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.config import MICROS
from moodtide.sources.messages import earliest_statuses, parse_messages, read_messages
from moodtide.sources.posts import POSTS_SCHEMA, read_posts
from moodtide.streaming.tables import read_before, write_batch

HOUR_PARTITION = "created_hour"
QUARANTINE_SCHEMA = "shard int, msg_offset bigint, received_at timestamp, reason string"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _hour(ts: F.Column) -> F.Column:
    """Hours since the epoch: a time-zone free partition value."""
    return F.floor(F.unix_micros(ts) / (3_600 * MICROS)).cast("long")


class FirstArrivalWriter:
    """``foreachBatch`` body appending posts whose id was not written before.

    ``prepare`` turns the raw micro-batch into one row per post id (its
    earliest copy in the batch) with a non-null ``created_at``, the
    rejected rows (or None), and any DataFrames it cached, which are
    released once the batch is written.
    """

    def __init__(self, out: str, prepare, quarantine: str | None = None):
        self.out = out
        self.prepare = prepare
        self.quarantine = quarantine

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cached = [batch.persist()]
        try:
            posts, rejected, held = self.prepare(cached[0])
            cached.extend(held)
            if self.quarantine is not None and rejected is not None:
                known = read_before(spark, self.quarantine, batch_id, f"{QUARANTINE_SCHEMA}, batch_id bigint")
                if known is not None:
                    rejected = rejected.join(known.select("shard", "msg_offset"), ["shard", "msg_offset"], "left_anti")
                write_batch(rejected, self.quarantine, batch_id)
            hourly = posts.withColumn(HOUR_PARTITION, _hour(F.col("created_at"))).persist()
            cached.append(hourly)
            earlier = read_before(spark, self.out, batch_id, f"post_id bigint, {HOUR_PARTITION} bigint, batch_id bigint")
            fresh = hourly if earlier is None else hourly.join(earlier.select("post_id"), "post_id", "left_anti")
            write_batch(fresh, self.out, batch_id, partition_by=(HOUR_PARTITION,))
        finally:
            for df in cached:
                df.unpersist()


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started here keep their state in RocksDB, on disk, unless the
    session names a state store itself.  Spark's default store holds all state
    in memory.  A stream resumed from a checkpoint keeps the store it began with.
    """
    if spark.conf.get(STATE_STORE, None):
        yield
        return
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE)


def with_new_ids(posts: DataFrame) -> DataFrame:
    """A post stream with one more row, ``is_new``, for each id never seen before.

    Spark keeps the seen ids in the stream's checkpointed state. They never
    expire, since a copy may come at any time, so start the stream under
    ``state_on_disk``.
    """
    new = posts.select("post_id").dropDuplicates().withColumn("is_new", F.lit(True))
    timed = posts.withColumn("arrival_time", F.coalesce("arrived_at", "created_at"))
    return timed.select("post_id", "author_id", "created_at", "arrival_time", "text").unionByName(new, allowMissingColumns=True)


def first_arrivals(batch: DataFrame) -> DataFrame:
    """Of a micro-batch of ``with_new_ids``, the earliest copy of each new post."""
    row = F.struct("author_id", "created_at", "arrival_time", "text")
    copy = F.struct(F.col("arrival_time").isNull(), "arrival_time")
    first = batch.groupBy("post_id").agg(
        F.min_by(row, F.when(F.col("is_new").isNull(), copy)).alias("r"), F.max("is_new").alias("is_new")
    )
    return first.where("is_new").select("post_id", "r.*")


def valid_message_posts(batch: DataFrame) -> tuple[DataFrame, DataFrame, tuple[DataFrame, ...]]:
    """Parse raw messages once: earliest valid status per id, and rejected messages."""
    parsed = parse_messages(batch).persist()
    # Reads of the same place in a shard are one message: the first one counts.
    first = F.min_by(F.struct("received_at", "reason"), "received_at").alias("r")
    rejected = parsed.where(F.col("reason").isNotNull()).groupBy("shard", "msg_offset").agg(first)
    return earliest_statuses(parsed), rejected.select("shard", "msg_offset", "r.*"), (parsed,)


def _start(stream: DataFrame, writer, checkpoint: str, available_now: bool, processing_time: str):
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def dedup_posts_stream(spark: SparkSession, posts_source: str, out: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = False,
                       processing_time: str = "10 seconds"):
    """Start deduplicating a post stream into ``out`` (first arrival per id)."""
    posts = read_posts(spark, posts_source, streaming=True, max_files_per_trigger=max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(first_arrivals(batch), out, batch_id)

    with state_on_disk(spark):
        return _start(with_new_ids(posts), write, checkpoint, available_now, processing_time)


def ingest_messages_stream(spark: SparkSession, messages_source: str, out: str, quarantine: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = False,
                           processing_time: str = "10 seconds"):
    """Start parsing raw message files into a posts table and a quarantine table."""
    msgs = read_messages(spark, messages_source, streaming=True)
    if max_files_per_trigger:
        msgs = spark.readStream.schema(msgs.schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(messages_source)
    writer = FirstArrivalWriter(out, valid_message_posts, quarantine)
    return _start(msgs, writer, checkpoint, available_now, processing_time)


def read_deduped(spark: SparkSession, out: str) -> DataFrame:
    schema = "post_id bigint, author_id bigint, created_at timestamp, arrival_time timestamp, text string"
    return spark.read.schema(schema).parquet(out)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.schema(POSTS_SCHEMA).parquet(out)
    return rows.select("post_id", "author_id", "created_at", "arrived_at", "text", "lang", "geo")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)

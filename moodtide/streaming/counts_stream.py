"""Sliding counts as continuous queries that append each closed window once
to a Parquet table; the file sink and the checkpoint together make every
window appear exactly once across stops and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtide.operators.counts import HOUR_KEY
from moodtide.sources.posts import read_posts
from moodtide.streaming.cloud_stream import materialize_lexicon
from moodtide.streaming.windows import closed_sliding_counts, stream_mentions


def _start(counts: DataFrame, out: str, checkpoint: str, available_now: bool, processing_time: str):
    w = counts.writeStream.format("parquet").outputMode("append").option("path", out)
    w = w.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def checkpointed_counts(spark: SparkSession, posts_source: str, lexicon: DataFrame, out: str, checkpoint: str,
                        watermark: str, max_files_per_trigger: int | None = None,
                        available_now: bool = False, processing_time: str = "10 seconds"):
    """Start the arrival-time sliding counts per (feeling, creation hour)."""
    posts = read_posts(spark, posts_source, streaming=True, max_files_per_trigger=max_files_per_trigger)
    mentions = stream_mentions(posts, materialize_lexicon(lexicon), "arrival_time", watermark)
    counts = closed_sliding_counts(mentions, ("feel", *HOUR_KEY), "arrival_time")
    return _start(counts.select("tick", "feel", *HOUR_KEY, "weight"), out, checkpoint, available_now, processing_time)


def event_time_counts(spark: SparkSession, posts_source: str, lexicon: DataFrame, out: str, checkpoint: str,
                      watermark: str, max_files_per_trigger: int | None = None,
                      available_now: bool = False, processing_time: str = "10 seconds"):
    """Start sliding counts per feeling windowed on creation time.  Posts
    whose creation time is behind the watermark when they arrive are
    dropped by Spark as late data."""
    posts = read_posts(spark, posts_source, streaming=True, max_files_per_trigger=max_files_per_trigger)
    mentions = stream_mentions(posts, materialize_lexicon(lexicon), "created_at", watermark)
    counts = closed_sliding_counts(mentions, ("feel",), "created_at")
    return _start(counts.select("tick", "feel", "weight"), out, checkpoint, available_now, processing_time)


def read_counts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)

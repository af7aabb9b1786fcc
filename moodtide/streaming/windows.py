"""Windowed mention counts on a stream, emitted once per closed window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.config import TICK_SECONDS, WINDOW_SECONDS
from moodtide.operators.matching import match_feelings


def stream_mentions(posts: DataFrame, lexicon: DataFrame, time_col: str, watermark: str,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Mentions of a post stream with the watermark set on the posts.

    The watermark is placed before the lexicon join so that posts without
    a mention still move event time forward.  ``time_col`` is
    ``arrival_time`` (arrived_at, or created_at when unknown) or
    ``created_at``.
    """
    timed = posts.withColumn("arrival_time", F.coalesce("arrived_at", "created_at"))
    timed = timed.withWatermark(time_col, watermark)
    cols = tuple(c for c in (*keep, time_col) if c not in ("arrival_time",))
    return match_feelings(timed, lexicon, keep=cols)


def closed_sliding_counts(mentions: DataFrame, key: tuple[str, ...], time_col: str,
                          tick_seconds: int = TICK_SECONDS, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Counts per key over ``window`` every ``tick``, in append mode.

    Mentions are first counted per ``tick``-long batch; the batch counts
    are then windowed by their event time (the batch's last instant), so
    each mention is aggregated once and only the small batch rows are
    expanded into the six windows.  A window is emitted once, complete,
    when the watermark passes its end.  Columns: ``tick`` (window end),
    ``tick_s``, the key and ``weight``.
    """
    batches = mentions.groupBy(F.window(time_col, f"{tick_seconds} seconds").alias("b"), *key).agg(
        F.count(F.lit(1)).alias("n")
    )
    slid = batches.groupBy(
        F.window(F.window_time("b"), f"{window_seconds} seconds", f"{tick_seconds} seconds").alias("w"), *key
    ).agg(F.sum("n").alias("weight"))
    return slid.select(
        F.col("w.end").alias("tick"),
        F.unix_seconds(F.col("w.end")).alias("tick_s"),
        *key,
        F.col("weight").cast("long").alias("weight"),
    )

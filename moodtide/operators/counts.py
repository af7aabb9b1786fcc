"""Counting mentions: per creation hour, per 10 s arrival batch and over
sliding 60 s windows, with optional zero filling of idle keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.config import MICROS, TICK_SECONDS, WINDOW_SECONDS

HOUR_KEY = ("year", "month", "day", "hour")


def hourly_counts(mentions: DataFrame) -> DataFrame:
    """Mentions per feeling and creation hour: ``feel, year, month, day,
    hour, weight``.  Partial aggregation runs before the shuffle."""
    return mentions.groupBy("feel", *HOUR_KEY).agg(F.count(F.lit(1)).alias("weight"))


def tumbling_counts(mentions: DataFrame, key: tuple[str, ...] = ("feel", *HOUR_KEY), time_col: str = "arrival_time",
                    tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Mentions per key in each arrival batch ``[tick - 10 s, tick)``.

    ``tick`` is epoch seconds as a long (``tick_s``) and as a TIMESTAMP.
    """
    step = tick_seconds * MICROS
    tick_s = ((F.floor(F.unix_micros(F.col(time_col)) / step) + 1) * tick_seconds).alias("tick_s")
    counts = mentions.groupBy(tick_s, *key).agg(F.count(F.lit(1)).alias("weight"))
    return counts.select(F.timestamp_seconds("tick_s").alias("tick"), "tick_s", *key, "weight")


def sliding_from_tumbling(tumbling: DataFrame, key: tuple[str, ...], tick_seconds: int = TICK_SECONDS,
                          window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Window per-batch counts into sliding counts.

    A batch ending at ``b`` lies in the windows ending at ``b``, ``b + 10``,
    ... ``b + 50``, so each (already aggregated) batch row is expanded
    ``window / tick`` times and summed.  The expansion runs on the small
    per-batch counts rather than on every mention.
    """
    n = window_seconds // tick_seconds
    ends = F.sequence(F.col("tick_s"), F.col("tick_s") + (n - 1) * tick_seconds, F.lit(tick_seconds).cast("long"))
    shifted = tumbling.select(F.explode(ends).alias("tick_s"), *key, "weight")
    summed = shifted.groupBy("tick_s", *key).agg(F.sum("weight").alias("weight"))
    return summed.select(F.timestamp_seconds("tick_s").alias("tick"), "tick_s", *key, "weight")


def sliding_counts(mentions: DataFrame, key: tuple[str, ...] = ("feel", *HOUR_KEY), time_col: str = "arrival_time",
                   tick_seconds: int = TICK_SECONDS, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Mentions per key over ``[tick - 60 s, tick)`` at every 10 s tick.

    Only (tick, key) pairs with a mention appear; every mention lies in
    exactly six windows.
    """
    tumbling = tumbling_counts(mentions, key, time_col, tick_seconds)
    return sliding_from_tumbling(tumbling, key, tick_seconds, window_seconds)


def zero_fill(counts: DataFrame, key: tuple[str, ...], until_s: F.Column | None = None,
              tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Give every key a row at each tick from its first tick through
    ``until_s`` (epoch seconds), weight 0 where it had none.

    By default ``until_s`` is one tick after the last tick of ``counts``.
    The grid is generated per key from its own first tick (bounded by the
    time span, not by the data), the end comes from a scalar subquery, and
    grid and counts are merged by a union and one aggregation, so no join
    is needed.
    """
    firsts = counts.groupBy(*key).agg(F.min("tick_s").alias("first_s"))
    if until_s is None:
        until_s = counts.agg((F.max("tick_s") + tick_seconds).alias("until_s")).scalar()
    grid = firsts.select(
        *key,
        F.explode(F.sequence("first_s", until_s.cast("long"), F.lit(tick_seconds).cast("long"))).alias("tick_s"),
        F.lit(0).cast("long").alias("weight"),
    )
    merged = counts.select("tick_s", *key, F.col("weight").cast("long").alias("weight")).unionByName(grid)
    filled = merged.groupBy("tick_s", *key).agg(F.sum("weight").alias("weight"))
    return filled.select(F.timestamp_seconds("tick_s").alias("tick"), "tick_s", *key, "weight")


def sliding_zero_filled(tumbling: DataFrame, key: tuple[str, ...], tick_seconds: int = TICK_SECONDS,
                        window_seconds: int = WINDOW_SECONDS, idle_ticks: int = 1) -> DataFrame:
    """Sliding counts with zero filling, in one aggregation.

    Equivalent to ``zero_fill(sliding_from_tumbling(...))`` with the end
    ``idle_ticks`` after the last window: a key's first window is its first
    batch's, and the last window ends ``window - tick`` after the last
    batch.  The shifted batch rows and the per-key grid of zeros are
    unioned and summed once, so windowing and filling share one shuffle.

    The grid bounds come from the aggregated batch counts themselves (the
    filter on the count keeps the optimizer from folding this back onto
    the raw mentions), so the posts are scanned once and the batch
    counts' exchange is reused.  The global end is a window over one row
    per key, a number bounded by the lexicon and the time span.
    """
    n = window_seconds // tick_seconds
    step = F.lit(tick_seconds).cast("long")
    ends = F.sequence(F.col("tick_s"), F.col("tick_s") + (n - 1) * tick_seconds, step)
    shifted = tumbling.select(F.explode(ends).alias("tick_s"), *key, F.col("weight").cast("long").alias("weight"))
    spans = tumbling.where(F.col("weight") > 0).groupBy(*key).agg(
        F.min("tick_s").alias("first_s"), F.max("tick_s").alias("last_s")
    )
    until_s = (F.max("last_s").over(Window.partitionBy()) + (n - 1 + idle_ticks) * tick_seconds).alias("until_s")
    grid = spans.select(*key, "first_s", until_s).select(
        F.explode(F.sequence("first_s", "until_s", step)).alias("tick_s"),
        *key,
        F.lit(0).cast("long").alias("weight"),
    )
    filled = shifted.unionByName(grid).groupBy("tick_s", *key).agg(F.sum("weight").alias("weight"))
    return filled.select(F.timestamp_seconds("tick_s").alias("tick"), "tick_s", *key, "weight")

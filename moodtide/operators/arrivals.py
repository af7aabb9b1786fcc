"""How posts arrive: delays between creation and arrival, per creation hour,
and repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.config import MICROS, TICK_SECONDS, WINDOW_SECONDS
from moodtide.functions.calendar import arrival_time, hour_key_columns

HOUR_KEY = ("year", "month", "day", "hour")

# A post is late when it arrives more than this long after it was created.
LATE_SECONDS = 60

# Delays that a stream may be given before it closes a window.
WATERMARK_SECONDS = (0, 10, 60, 300, 3600)


def _lag_micros() -> F.Column:
    return F.unix_micros("arrived_at") - F.unix_micros("created_at")


def distinct_rows(posts: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """One row per distinct posts row, carrying only ``keep`` columns.

    Rows are compared column by column, nulls included. Only the text is
    replaced by its SHA-256, so that the shuffle carries no long texts.
    """
    key = [F.sha2(F.col(c), 256).alias(c) if c == "text" else F.col(c) for c in posts.columns]
    return posts.select(*key).distinct().select(*keep)


def late_post_report(posts: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per UTC creation hour over distinct post rows: rows with an arrival
    time, late and early ones, the worst lag in whole seconds (truncated
    toward zero) and rows without an arrival time."""
    rows = distinct_rows(posts, keep=("created_at", "arrived_at"))
    keyed = rows.select(*hour_key_columns(F.col("created_at")), "arrived_at", _lag_micros().alias("lag"))
    has = F.col("arrived_at").isNotNull()
    agg = keyed.groupBy(*HOUR_KEY).agg(
        F.count(F.when(has, 1)).alias("posts"),
        F.count(F.when(has & (F.col("lag") > late_seconds * MICROS), 1)).alias("late"),
        F.count(F.when(has & (F.col("lag") < 0), 1)).alias("early"),
        F.max(F.when(has, F.col("lag"))).alias("max_lag"),
        F.count(F.when(~has, 1)).alias("no_arrival"),
    )
    max_s = (F.when(F.col("max_lag") >= 0, F.floor(F.col("max_lag") / MICROS))
             .otherwise(F.ceil(F.col("max_lag") / MICROS))).cast("long")
    return agg.select(*HOUR_KEY, "posts", "late", "early", max_s.alias("max_lag_s"), "no_arrival")


def arrival_lag_quantiles(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of the arrival lag in seconds per UTC
    creation hour, with the exact row count.  Each task keeps one bounded
    quantile sketch per hour (relative rank error about 1/accuracy)."""
    lagged = posts.where(F.col("arrived_at").isNotNull()).select(
        *hour_key_columns(F.col("created_at")), (_lag_micros() / F.lit(float(MICROS))).alias("lag_s")
    )
    q = F.percentile_approx("lag_s", [0.5, 0.9, 0.99], accuracy)
    agg = lagged.groupBy(*HOUR_KEY).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(*HOUR_KEY, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def newest_before(posts: DataFrame) -> DataFrame:
    """Per distinct arrival time, the greatest ``created_at`` of all posts that
    arrived strictly earlier, as ``arrival_us, seen_us``; null for the first.

    The running maximum is taken within seconds, over the seconds of an hour and over
    hours, so that no task orders more than one of these.
    """
    arrival = F.unix_micros(arrival_time(F.col("arrived_at"), F.col("created_at")))
    times = posts.groupBy(arrival.alias("arrival_us")).agg(F.max(F.unix_micros("created_at")).alias("newest"))
    times = times.withColumn("second", F.floor(F.col("arrival_us") / MICROS))

    def earlier(inside: str, order: str):
        return F.max("newest").over(Window.partitionBy(inside).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))

    seconds = times.groupBy("second").agg(F.max("newest").alias("newest")).withColumn("hour", F.floor(F.col("second") / 3600))
    hours = seconds.groupBy("hour").agg(F.max("newest").alias("newest")).withColumn("all", F.lit(0))
    of_hour = hours.select("hour", earlier("all", "hour").alias("before_hour"))
    of_second = seconds.select("second", "hour", earlier("hour", "second").alias("before_second")).join(of_hour, "hour")
    return times.select("arrival_us", "second", earlier("second", "arrival_us").alias("before")).join(of_second, "second").select(
        "arrival_us", F.greatest("before", "before_second", "before_hour").alias("seen_us")
    )


def watermark_losses(posts: DataFrame, mentions: DataFrame, delays: tuple[int, ...] = WATERMARK_SECONDS) -> DataFrame:
    """What a live count would lose of each feeling at each watermark delay:
    ``delay_s, feel, weight, lost``.

    A mention counts in every 60 s window that holds its creation time. A
    window is lost to it when the window had closed before the mention
    arrived: its end is at least ``delay_s`` behind the newest post seen by then.
    ``mentions`` need ``created_at``.
    """
    windows = WINDOW_SECONDS // TICK_SECONDS
    step = TICK_SECONDS * MICROS
    first = (F.floor(F.unix_micros("created_at") / step) + 1) * step
    counts = mentions.groupBy(F.unix_micros("arrival_time").alias("arrival_us"), first.alias("first_us"), "feel").agg(
        F.count(F.lit(1)).alias("n")
    )

    def lost(delay: int) -> F.Column:
        closed = F.floor((F.col("seen_us") - delay * MICROS - F.col("first_us")) / step) + 1
        return F.sum(F.col("n") * F.greatest(F.lit(0), F.least(F.lit(windows), F.coalesce(closed, F.lit(0)))))

    per_feel = counts.join(newest_before(posts), "arrival_us").groupBy("feel").agg(
        (F.sum("n") * windows).alias("weight"), *[lost(d).alias(f"lost_{d}") for d in delays]
    )
    rows = [F.struct(F.lit(d).alias("delay_s"), F.col(f"lost_{d}").cast("long").alias("lost")) for d in delays]
    return per_feel.select("feel", "weight", F.inline(F.array(*rows))).select("delay_s", "feel", "weight", "lost")

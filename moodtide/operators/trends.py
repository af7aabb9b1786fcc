"""Changes over time: hour-over-hour deltas and spikes against a trailing mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.calendar import hour_start


def hour_over_hour(hourly: DataFrame) -> DataFrame:
    """Per feel, every UTC hour from its first to its last counted hour
    (weight 0 where absent), the previous hour's weight (0 first) and the
    change.  The filled rows per feeling are bounded by the time span.
    ``hourly`` holds positive counts only, as ``hourly_counts`` gives."""
    base = hourly.select(
        "feel", hour_start(F.col("year"), F.col("month"), F.col("day"), F.col("hour")).alias("hour_start"), "weight"
    )
    # The filter on the count keeps the optimizer from folding the span back
    # onto the rows under the hourly counts, so both uses share one
    # aggregation of them.
    span = base.where(F.col("weight") > 0).groupBy("feel").agg(
        F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi")
    )
    grid = span.select(
        "feel", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"),
        F.lit(0).cast("long").alias("weight"),
    )
    # Counts and zeros are merged by a union and one sum rather than a
    # join, whose inferred key filters would make the two uses of the
    # hourly counts differ and the posts be scanned twice.
    counted = base.select("feel", "hour_start", F.col("weight").cast("long").alias("weight"))
    filled = counted.unionByName(grid).groupBy("feel", "hour_start").agg(F.sum("weight").alias("weight"))
    prev = F.coalesce(F.lag("weight").over(Window.partitionBy("feel").orderBy("hour_start")), F.lit(0)).cast("long")
    return filled.select("feel", "hour_start", "weight", prev.alias("prev_weight")).withColumn(
        "change", F.col("weight") - F.col("prev_weight")
    )


def spikes(series: DataFrame, lookback: int = 30, min_weight: int = 20, factor: float = 3.0) -> DataFrame:
    """Ticks where a feeling's weight is at least ``min_weight`` and more
    than ``factor`` times the mean of its ``lookback`` preceding ticks;
    ticks with fewer preceding rows are not judged."""
    w = Window.partitionBy("feel").orderBy("tick").rowsBetween(-lookback, -1)
    judged = series.select(
        "tick", "feel", "weight", F.avg("weight").over(w).alias("baseline"), F.count(F.lit(1)).over(w).alias("n_prev")
    )
    hit = (F.col("n_prev") >= lookback) & (F.col("weight") >= min_weight) & (F.col("weight") > F.col("baseline") * factor)
    return judged.where(hit).select("tick", "feel", "weight", F.col("baseline").cast("double"))

"""Turning weights into the word cloud: totals, ranges, sizes, ranks,
shades and JSON payloads.

Every per-group computation here runs on already aggregated weights, so a
group holds at most one row per feeling: its size is bounded by the
lexicon, never by the number of posts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.payload import cloud_payload
from moodtide.functions.scaling import rank_shade, scaled_size


def project_weights(counts: DataFrame) -> DataFrame:
    """Keep ``tick, feel, weight`` of windowed counts, dropping the hour
    key without aggregating: a feeling can then appear once per hour key
    in a tick, so follow with ``feeling_totals(by=("tick",))``."""
    return counts.select("tick", "feel", "weight")


def feeling_totals(weights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum weight per feeling (within each ``by`` group)."""
    return weights.groupBy(*by, "feel").agg(F.sum("weight").alias("weight"))


def weight_range(weights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Least and greatest weight of each group, zeros included, and how
    many feelings it holds."""
    return weights.groupBy(*by).agg(
        F.min("weight").alias("min_weight"),
        F.max("weight").alias("max_weight"),
        F.count(F.lit(1)).cast("int").alias("n_feels"),
    )


def scale_sizes(weights: DataFrame, by: Sequence[str] = (), scale: int = 100) -> DataFrame:
    """Add ``size``: weight scaled to 0-``scale`` between the group's least
    (0) and greatest (``scale``) weight; 0 for all when they are equal."""
    w = Window.partitionBy(*by)
    return weights.withColumn("size", scaled_size(F.col("weight"), F.min("weight").over(w), F.max("weight").over(w), scale))


def rank_feelings(weights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rank`` (from 1): weight descending, ties by feel code point."""
    w = Window.partitionBy(*by).orderBy(F.col("weight").desc(), F.col("feel").asc())
    return weights.withColumn("rank", F.row_number().over(w).cast("int"))


def cloud(weights: DataFrame, by: Sequence[str] = (), scale: int = 100) -> DataFrame:
    """Size and rank every feeling of each group in one window pass."""
    w_all = Window.partitionBy(*by)
    w_ord = w_all.orderBy(F.col("weight").desc(), F.col("feel").asc())
    return weights.select(
        "*",
        scaled_size(F.col("weight"), F.min("weight").over(w_all), F.max("weight").over(w_all), scale).alias("size"),
        F.row_number().over(w_ord).cast("int").alias("rank"),
    )


def snapshot_json(sized: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One JSON payload per group: ``[{"text":feel,"size":n},...]`` in rank
    order.  Without ``by`` the whole input is one snapshot, ``[]`` if empty."""
    agg = sized.groupBy(*by).agg(cloud_payload(F.col("weight"), F.col("feel"), F.col("size")).alias("payload"))
    if not by:
        return agg.select(F.coalesce("payload", F.lit("[]")).alias("payload"))
    return agg


def rank_shades(ranked: DataFrame) -> DataFrame:
    """Add ``shade``: a grey '#rrggbb' by zero-based rank, darkest first."""
    return ranked.withColumn("shade", rank_shade(F.col("rank") - 1))

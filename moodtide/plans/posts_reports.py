"""Posts as received: the loaded table, its terms and mentions, map points,
arrival delays and trending words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.payload import geo_point
from moodtide.operators import arrivals
from moodtide.operators.heavy_hitters import approx_top_items
from moodtide.plans import inputs
from moodtide.sources.posts import posts_with_arrival


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with a checked schema and their arrival time, unfiltered."""
    p = posts_with_arrival(inputs.posts(spark, data_dir))
    return p.select("post_id", "created_at", "arrived_at", "arrival_time", "text", "geo")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every space-separated piece of every post and its lookup term."""
    return inputs.post_terms(spark, data_dir).select("post_id", "pos", "token", "term")


def match_feelings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feeling mention, with the creation hour and arrival time."""
    return inputs.mentions(spark, data_dir)


def geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """'lat,lon' of every located post."""
    p = inputs.posts(spark, data_dir)
    located = p.where(F.col("geo.lat").isNotNull() & F.col("geo.lon").isNotNull())
    return located.select("post_id", geo_point(F.col("geo.lat"), F.col("geo.lon")).alias("point"))


def late_post_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation hour: posts, late and early arrivals, worst delay."""
    return arrivals.late_post_report(inputs.posts(spark, data_dir))


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 arrival delay per creation hour."""
    return arrivals.arrival_lag_quantiles(inputs.posts(spark, data_dir))


def watermark_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions of each feeling that live counts would lose at different watermark delays."""
    return arrivals.watermark_losses(inputs.posts(spark, data_dir), inputs.mentions(spark, data_dir, keep=("created_at",)))


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms that make up about 0.15% of all terms or more, matched or not,
    with estimated counts: none above 0.2% is missing, none below 0.1% is there."""
    top = approx_top_items(inputs.post_terms(spark, data_dir), "term", min_share=0.0015)
    return top.select(F.col("item").alias("term"), "est")

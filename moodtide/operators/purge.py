"""Removing posts from what is stored: the posts and their hourly feeling counts.

Both tables are partitioned by creation time. A purge looks for the posts by id
and then rewrites only the partitions that hold them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from moodtide.config import run_folder
from moodtide.operators.counts import HOUR_KEY, hourly_counts
from moodtide.operators.hourly_store import DAY_PARTITIONS, HOURLY_COLUMNS, read_hourly_table, write_hourly_table
from moodtide.operators.matching import match_feelings
from moodtide.sources.posts import POSTS_SCHEMA

STORED_POSTS = StructType([*POSTS_SCHEMA, StructField("created_hour", LongType())])


def write_posts(posts: DataFrame, path: str) -> None:
    """Write posts partitioned by creation hour (hours since the epoch, -1 if
    unknown). Only the hours present in ``posts`` are replaced."""
    hour = F.coalesce(F.floor(F.unix_seconds("created_at") / 3600), F.lit(-1))
    (posts.select(*POSTS_SCHEMA.names).withColumn("created_hour", hour).repartition("created_hour").write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("created_hour").parquet(path))


def read_stored_posts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_POSTS).parquet(path)


def _rewrite(kept: DataFrame, concerned: DataFrame, keys: list[str], path: str, write: Callable[[DataFrame, str], None]) -> None:
    """Replace the partitions ``concerned`` by the rows ``kept``. A partition
    without any row left is overwritten with an empty table."""
    emptied = concerned.join(kept.select(*keys).distinct(), keys, "left_anti").collect()
    write(kept, path)
    for key in emptied:
        folder = "/".join(f"{k}={key[k]}" for k in keys)
        kept.limit(0).drop(*keys).coalesce(1).write.mode("overwrite").parquet(f"{path}/{folder}")


def purge_posts(ids: DataFrame, posts_path: str, hourly_path: str, lexicon: DataFrame) -> DataFrame:
    """Remove every stored row whose ``post_id`` is in ``ids`` (distinct) and its
    mentions from the hourly counts. Returns ``post_id, removed, mentions`` for
    each id, 0 for posts that are not stored.

    The hourly counts are corrected before the posts go. If a purge stops between
    the two, write the hourly table of the days concerned anew before the next one.
    """
    spark = ids.sparkSession
    stored = read_stored_posts(spark, posts_path)
    aside = run_folder(spark, "purged_posts")
    stored.join(ids, "post_id", "left_semi").write.parquet(aside)
    removed = spark.read.schema(stored.schema).parquet(aside)
    mentions = match_feelings(removed, lexicon)

    less = hourly_counts(mentions).withColumn("weight", -F.col("weight"))
    days = less.select(*DAY_PARTITIONS).distinct()
    hourly = read_hourly_table(spark, hourly_path).join(F.broadcast(days), DAY_PARTITIONS, "left_semi")
    left = hourly.unionByName(less.select(*HOURLY_COLUMNS)).groupBy("feel", *HOUR_KEY).agg(F.sum("weight").alias("weight"))
    _rewrite(left.where("weight > 0"), days, DAY_PARTITIONS, hourly_path, write_hourly_table)

    hours = removed.select("created_hour").distinct()
    touched = [r["created_hour"] for r in hours.collect()]
    kept = stored.where(F.col("created_hour").isin(touched)).join(ids, "post_id", "left_anti")
    _rewrite(kept, hours, ["created_hour"], posts_path, write_posts)

    rows = removed.groupBy("post_id").agg(F.count(F.lit(1)).alias("removed"))
    said = mentions.groupBy("post_id").agg(F.count(F.lit(1)).alias("mentions"))
    return ids.join(rows, "post_id", "left").join(said, "post_id", "left").select(
        "post_id", F.coalesce("removed", F.lit(0)).alias("removed"), F.coalesce("mentions", F.lit(0)).alias("mentions")
    )

"""Feelings summed up in every combination of hour, language and client."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.config import checkpoint_root

PROPERTIES = {"by_hour": "hour_start", "by_lang": "lang", "by_client": "client_app"}
VIEWS_SCHEMA = (
    "hour_start timestamp, lang string, client_app string, feel string, mentions bigint, posts bigint, authors bigint, "
    "by_hour boolean, by_lang boolean, by_client boolean"
)


def _in_views(places: F.Column) -> F.Column:
    """The distinct rows of all views that an array of ``PROPERTIES`` structs belongs to."""

    def view(place: F.Column, kept: tuple[bool, ...]) -> F.Column:
        flags = [F.lit(k).alias(flag) for k, flag in zip(kept, PROPERTIES)]
        values = [(place[c] if k else F.lit(None)).cast("timestamp" if c == "hour_start" else "string").alias(c)
                  for k, c in zip(kept, PROPERTIES.values())]
        return F.struct(*flags, *values)

    every = list(product((True, False), repeat=len(PROPERTIES)))
    return F.array_distinct(F.flatten(F.transform(places, lambda p: F.array(*[view(p, kept) for kept in every]))))


def aggregated_views(mentions: DataFrame) -> DataFrame:
    """Mentions, distinct posts and distinct authors per feeling, in every
    combination of ``hour_start``, ``lang`` and ``client_app``.

    ``by_hour``, ``by_lang`` and ``by_client`` say which of them a row's view keeps, so a missing
    language is told apart from all languages. A post or author is brought
    together once, with the few places it occurs in, and counted once in each row of the
    views. So distinct counts need one shuffle of posts and one of authors, not one per view.
    """
    checkpoint_root(mentions.sparkSession)
    place = F.struct(*PROPERTIES.values()).alias("place")
    found = mentions.groupBy("post_id", "author_id", place, "feel").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    zero = F.lit(0).cast("long")

    def reach(who: str) -> DataFrame:
        places = found.where(F.col(who).isNotNull()).groupBy(who, "feel").agg(F.collect_set("place").alias("places"))
        return places.select("feel", F.inline(_in_views(F.col("places")))).withColumn(who, F.lit(1).cast("long"))

    total = found.groupBy("place", "feel").agg(F.sum("n").alias("n"))
    total = total.select("feel", "n", F.inline(_in_views(F.array("place"))))
    parts = [
        total.withColumns({"post_id": zero, "author_id": zero}),
        reach("post_id").withColumns({"n": zero, "author_id": zero}),
        reach("author_id").withColumns({"n": zero, "post_id": zero}),
    ]
    every = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return every.groupBy(*PROPERTIES, *PROPERTIES.values(), "feel").agg(
        F.sum("n").alias("mentions"), F.sum("post_id").alias("posts"), F.sum("author_id").alias("authors")
    )


def write_views(views: DataFrame, path: str) -> None:
    """Store the views with a partition for each, so that a dashboard reads only its own."""
    views.repartition(*PROPERTIES).write.mode("overwrite").partitionBy(*PROPERTIES).parquet(path)


def read_views(spark: SparkSession, path: str) -> DataFrame:
    columns = [*PROPERTIES, *PROPERTIES.values(), "feel", "mentions", "posts", "authors"]
    return spark.read.schema(VIEWS_SCHEMA).parquet(path).select(*columns)

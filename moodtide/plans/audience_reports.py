"""Who mentions which feeling: authors, posts, languages and places."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.operators import audience as A
from moodtide.config import run_folder
from moodtide.functions.calendar import hour_start
from moodtide.functions.text import lookup_term
from moodtide.operators.matching import lexicon_for_join, match_feelings, match_tokens
from moodtide.operators import transitions, views
from moodtide.plans import inputs


def author_feeling_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author and feeling: mentions and distinct posts."""
    return A.author_feeling_profile(inputs.mentions(spark, data_dir, keep=("author_id",)))


def top_authors_per_feeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten authors with most mentions of each feeling."""
    return A.top_authors_per_feeling(author_feeling_profile(spark, data_dir))


def distinct_authors_per_feeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct authors per UTC day and feeling."""
    return A.distinct_authors(inputs.mentions_by_day(spark, data_dir, keep=("author_id",)))


def approx_distinct_authors_per_feeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct authors per UTC day and feeling (HyperLogLog++)."""
    return A.approx_distinct_authors(inputs.mentions_by_day(spark, data_dir, keep=("author_id",)))


def feeling_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts mentioning both feelings of each pair."""
    return A.feeling_cooccurrence(inputs.mentions(spark, data_dir))


def post_dominant_feeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's most mentioned feeling."""
    return A.post_dominant_feeling(inputs.mentions(spark, data_dir))


def feeling_share_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per declared language and feeling, with the share."""
    return A.feeling_share_by(inputs.mentions(spark, data_dir, keep=("lang",)), "lang")


def geo_feeling_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per one-degree cell and feeling, for posts with a valid location."""
    located = inputs.posts(spark, data_dir).where(A.valid_geo(F.col("geo")))
    return A.geo_feeling_grid(match_feelings(located, inputs.lexicon(spark, data_dir), keep=("geo",)))


def hot_author_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation hour, the share of mentions from the most active author."""
    return A.hot_author_share(inputs.mentions(spark, data_dir, keep=("author_id",)))


def author_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting sessions per author split at five-minute silences, with mentions.

    Each distinct post counts once: copies share author, time and text, so
    a post's mentions are its distinct matched token positions.  Posts are
    scanned once: every piece (one null piece for a post without text) is
    left-joined to the lexicon, and one aggregation per post gives its
    author, time and mentions.
    """
    pieces = inputs.posts(spark, data_dir).select(
        "post_id", "author_id", "created_at", F.posexplode_outer(F.split("text", " ", -1)).alias("pos", "token")
    )
    terms = pieces.withColumn("term", lookup_term(F.col("token")))
    joined = terms.join(lexicon_for_join(inputs.lexicon(spark, data_dir)), "term", "left")
    matched_pos = F.when(F.col("feel").isNotNull() & (F.col("term") != ""), F.col("pos"))
    posts = joined.groupBy("post_id").agg(
        F.min("author_id").alias("author_id"),
        F.min("created_at").alias("created_at"),
        F.count_distinct(matched_pos).cast("long").alias("mentions"),
    )
    return A.author_sessions(posts.select("author_id", "created_at", "mentions"))


def sampled_posts_per_feeling(spark: SparkSession, data_dir: str, seed: int | None = None) -> DataFrame:
    """Up to 100 randomly drawn posts per feeling, with their text.

    Each run draws a new seed unless one is given, so every qualifying
    post has the same chance of being picked in any run."""
    if seed is None:
        seed = random.randrange(1 << 31)
    return A.sample_posts_per_feeling(inputs.mentions(spark, data_dir), inputs.posts(spark, data_dir), n=100, seed=seed)


def feeling_by_client_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feeling mix per posting client: mentions and each feeling's share
    within the client (a null client is a group of its own)."""
    return A.feeling_share_by(inputs.mentions(spark, data_dir, keep=("client_app",)), "client_app")


def feeling_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rhythm of feelings: mentions per UTC hour of the day (0-23,
    all days together) and feeling, and each feeling's share of its hour."""
    return A.feeling_share_by(inputs.mentions(spark, data_dir), "hour")


def hashtag_feeling_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feeling, how many of its mentions were written as hashtags."""
    return A.hashtag_share(match_tokens(inputs.posts(spark, data_dir), inputs.lexicon(spark, data_dir)))


def feeling_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How moods move: which feeling an author's next post expresses."""
    return transitions.feeling_transitions(inputs.posts(spark, data_dir), inputs.lexicon(spark, data_dir))


def aggregated_views(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Mentions and reach by hour, language and client in every combination,
    written to a stored table and read back from it."""
    path = out or run_folder(spark, "aggregated_views")
    hour = hour_start(F.col("year"), F.col("month"), F.col("day"), F.col("hour"))
    mentions = inputs.mentions(spark, data_dir, keep=("author_id", "lang", "client_app")).withColumn("hour_start", hour)
    views.write_views(views.aggregated_views(mentions), path)
    return views.read_views(spark, path)

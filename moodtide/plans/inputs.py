"""Loading the tracker's tables from a data folder and deriving the shared
intermediate results every report starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.calendar import utc_date
from moodtide.operators.matching import match_feelings, tokenize
from moodtide.sources.feed import read_subscriber_feed
from moodtide.sources.lexicon import load_lexicon, read_lexicon
from moodtide.sources.messages import read_messages
from moodtide.sources.posts import read_posts
from moodtide.sources.tables import table_path
from moodtide.sources.weights import read_weight_log


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_posts(spark, table_path(data_dir, "posts"))


def lexicon_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lexicon(spark, table_path(data_dir, "lexicon_lines"))


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_lexicon(spark, table_path(data_dir, "lexicon_lines"))


def weight_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_weight_log(spark, table_path(data_dir, "weight_log"))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_subscriber_feed(spark, table_path(data_dir, "subscriber_feed"))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, "post_messages"))


def post_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every term of every post row (``post_id, pos, token, term``)."""
    return tokenize(posts(spark, data_dir))


def mentions(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every feeling mention of every post row, with ``keep`` post columns.

    ``day`` may be named in ``keep``; it is the UTC date of created_at.
    """
    p = posts(spark, data_dir)
    cols = list(keep)
    if "day_date" in cols:
        p = p.withColumn("day_date", utc_date(F.col("created_at")))
    return match_feelings(p, lexicon(spark, data_dir), keep=tuple(cols))


def mentions_by_day(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Mentions with ``day`` as the UTC creation DATE (replacing the day of month)."""
    m = mentions(spark, data_dir, keep=("day_date", *keep))
    return m.drop("day").withColumnRenamed("day_date", "day")

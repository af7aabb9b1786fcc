"""The lexicon and how well it covers the posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.calendar import utc_date
from moodtide.operators import lexicon_audit as L
from moodtide.operators.audience import top_terms_per_feeling as _top_terms
from moodtide.operators.matching import match_terms, tokenize
from moodtide.operators import prediction, vocabulary
from moodtide.plans import inputs


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty lexicon line as ``line_no, term, feel``."""
    return inputs.lexicon_entries(spark, data_dir)


def load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feeling per term, the last line winning."""
    return inputs.lexicon(spark, data_dir).select("term", "feel", "line_no")


def lexicon_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms listed on several lines, their feelings and the winner."""
    return L.lexicon_conflicts(inputs.lexicon_entries(spark, data_dir))


def unmatchable_lexicon_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved terms no space-split token can ever produce."""
    return L.unmatchable_terms(inputs.lexicon(spark, data_dir))


def unused_lexicon_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved terms that no post mentions."""
    return L.unused_terms(inputs.lexicon(spark, data_dir), inputs.mentions(spark, data_dir))


def unmatched_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most used hashtags that are not lexicon terms."""
    return L.unmatched_hashtags(inputs.post_terms(spark, data_dir), inputs.lexicon(spark, data_dir), n=50)


def top_terms_per_feeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most matched terms of each feeling."""
    return _top_terms(inputs.mentions(spark, data_dir))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: post rows, rows with at least one mention, and the share.

    Rows are told apart by a generated id; all mentions of a row are made
    in the row's own task, so the per-row reduction is complete before the
    shuffle and only one small row per matched post row crosses it.
    """
    rows = inputs.posts(spark, data_dir).select(
        F.monotonically_increasing_id().alias("row_id"), utc_date(F.col("created_at")).alias("day"), "text"
    )
    terms = tokenize(rows, keep=("row_id", "day"))
    matched = match_terms(terms, inputs.lexicon(spark, data_dir)).select("day", "row_id")
    return L.coverage_by_day(rows.select("day", "row_id"), matched)


def unlisted_term_feelings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the lexicon lacks, and how strongly each draws each feeling."""
    return vocabulary.unlisted_term_feelings(inputs.posts(spark, data_dir), inputs.lexicon(spark, data_dir))


def predict_feelings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A feeling for every post with words that the lexicon lacks, learned from the posts it labels."""
    return prediction.predict_feelings(inputs.posts(spark, data_dir), inputs.lexicon(spark, data_dir))

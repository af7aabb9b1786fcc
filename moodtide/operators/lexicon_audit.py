"""Audits of the lexicon itself and of how well it covers the posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.config import LEXICON_BROADCAST_LIMIT


def lexicon_conflicts(entries: DataFrame) -> DataFrame:
    """Terms on two or more lines: their line count, distinct feelings (by
    code point), the winning feeling (largest line number) and whether the
    lines disagree."""
    agg = entries.groupBy("term").agg(
        F.count(F.lit(1)).cast("int").alias("lines"),
        F.array_sort(F.collect_set("feel")).alias("feels"),
        F.max_by("feel", "line_no").alias("winner"),
    )
    return agg.where(F.col("lines") >= 2).select("term", "lines", "feels", "winner", (F.size("feels") > 1).alias("conflict"))


def unmatchable_terms(lexicon: DataFrame) -> DataFrame:
    """Resolved terms no space-split token can produce: the empty term and
    terms holding a space."""
    reason = F.when(F.col("term") == "", "empty").when(F.col("term").contains(" "), "space")
    return lexicon.select("term", "feel", reason.alias("reason")).where(F.col("reason").isNotNull())


def unused_terms(lexicon: DataFrame, mentions: DataFrame) -> DataFrame:
    """Resolved terms with no mention at all."""
    used = mentions.select("term").distinct()
    return lexicon.join(used, "term", "left_anti").select("term", "feel")


def unmatched_hashtags(terms: DataFrame, lexicon: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most used hashtag terms that are not lexicon terms."""
    tags = terms.where(F.col("token").startswith("#")).select("term")
    known = lexicon.select("term")
    # Broadcast only a lexicon whose size is checked; a larger one is
    # anti-joined with a shuffle.
    if known.count() <= LEXICON_BROADCAST_LIMIT:
        known = F.broadcast(known)
    missing = tags.join(known, "term", "left_anti")
    counts = missing.groupBy("term").agg(F.count(F.lit(1)).alias("uses"))
    order = [F.col("uses").desc(), F.col("term").asc()]
    top = counts.orderBy(*order).limit(n)
    # The ranking window runs over the n kept rows only.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "term", "uses")


def coverage_by_day(rows: DataFrame, matched_rows: DataFrame) -> DataFrame:
    """Per day: post rows, rows with at least one mention, and their share.
    ``rows`` has ``day, row_id``; ``matched_rows`` the ``day, row_id`` of
    every mention."""
    posts = rows.groupBy("day").agg(F.count(F.lit(1)).alias("posts"))
    matched = matched_rows.select("day", "row_id").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("matched"))
    out = posts.join(matched, "day", "left").select("day", "posts", F.coalesce("matched", F.lit(0)).cast("long").alias("matched"))
    return out.withColumn("share", F.col("matched") / F.col("posts"))

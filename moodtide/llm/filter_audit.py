"""How a chain of document filters depends on the order of its filters.

Five filters are applied in each of their 120 orders. A document is removed by
the first filter that it fails, so what each order removes follows from how many
documents fail which set of filters. Only those few counts are multiplied by the
orders, never the documents.

* A: fewer than 100 words.
* B: fewer than 80 different words among 100.
* C: more than 10 capital letters A-Z among 100 characters.
* D: holds a character of ``#$%&*|``.
* E: the text of a document with a smaller id.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtide.llm.corpus import table
from moodtide.llm.term_matrix import document_term_matrix, row_totals

FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10

# The audit as DuckDB SQL over the tables documents and labels.
FILTER_AUDIT_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda x: x <> '') AS words
    FROM documents
), failures AS (
    SELECT t.part,
           coalesce(l.quality = 1, false) AS good,
           coalesce(l.toxic = 1, false) AS toxic,
           CASE WHEN len(words) < 100 THEN 'A' ELSE '' END
           || CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' ELSE '' END
           || CASE WHEN 100 * len(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * len(text) THEN 'C' ELSE '' END
           || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
           || CASE WHEN t.doc_id > min(t.doc_id) OVER (PARTITION BY text) THEN 'E' ELSE '' END AS failed
    FROM texts t LEFT JOIN labels l USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS letter, filter_order[1:step - 1] AS earlier
    FROM orders, range(1, 6) r(step)
), outcomes AS (
    SELECT f.*, s.*, contains(failed, letter) AS fails,
           regexp_matches(failed, '[' || earlier || '-]') AS gone
    FROM failures f, steps s
), counted AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (NOT gone AND NOT fails) AS kept,
           count(*) FILTER (NOT gone AND fails) AS removed,
           count(*) FILTER (gone AND fails) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (NOT gone AND fails AND good) AS good_lost,
           count(*) FILTER (NOT gone AND fails AND toxic) AS toxic_lost
    FROM outcomes GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
"""


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id, part, digest, failed`` for every row; ``failed`` has the letters
    of A to D that the text fails, ``digest`` tells texts apart."""
    text = F.coalesce("text", F.lit(""))
    capitals = 100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITALS_PERCENT * F.length(text)
    matrix, _ = document_term_matrix(docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        capitals.alias("capitals"),
        text.rlike(r"[#$%&*|]").alias("signs"),
        "text",
    ))
    checks = {
        "A": F.col("n_words") < MIN_WORDS,
        "B": 100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words"),
        "C": F.col("capitals"),
        "D": F.col("signs"),
    }
    failed = F.concat(*(F.when(fails, letter).otherwise("") for letter, fails in checks.items()))
    return row_totals(matrix).select("doc_id", "part", "digest", failed.alias("failed"))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, good, toxic, n``: the number of documents for each set of failed filters.

    Of equal texts all but those with the smallest id fail E. Copies are counted
    per part and label before their text's smallest id is looked for, so that no
    task sees them one by one. A missing id counts as the greatest.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    group = ["digest", "part", "failed", "good", "toxic"]
    copies = (
        failed_filters(docs)
        .join(marks, "doc_id", "left")
        .fillna(False, ["good", "toxic"])
        .groupBy(*group, "doc_id")
        .agg(F.count("*").alias("n"))
        .groupBy(*group)
        .agg(F.sum("n").alias("n"), F.min(F.struct(F.isnull("doc_id"), "doc_id", "n")).alias("first"))
    )
    is_first = F.col("first.doc_id").eqNullSafe(F.min("first.doc_id").over(Window.partitionBy("digest")))
    split = copies.withColumn("firsts", F.when(is_first, F.col("first.n")).otherwise(0)).select(
        *group[1:],
        F.explode(F.array(
            F.struct(F.lit("").alias("e"), F.col("firsts").alias("n")),
            F.struct(F.lit("E").alias("e"), (F.col("n") - F.col("firsts")).alias("n")),
        )).alias("s"),
    )
    return split.groupBy("part", F.concat("failed", "s.e").alias("failed"), "good", "toxic").agg(F.sum("s.n").alias("n"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per language, order of the filters and step: documents ``kept`` after
    the step and ``removed`` by it, ``redundant`` (fail its filter, but were removed
    earlier), ``unique_fails`` (fail no other filter), ``good_lost`` and ``toxic_lost``
    (removed here and labelled so), and ``shapley``: what its filter removes in all
    orders together.

    Reads ``doc_id``, ``text`` and ``lang`` of ``docs`` and ``doc_id``, ``quality`` and
    ``toxic`` of ``labels``. Null texts count as empty, null languages as the empty
    name, null labels as none. Rows that share an id count one by one; copies of
    the smallest id's row do not fail E. An empty table gives no rows.
    """
    orders = F.array(*(F.lit("".join(p)) for p in permutations(FILTERS)))
    runs = failure_counts(docs, labels).withColumn("filter_order", F.explode(orders))
    # A document goes at the step of the first of its failed filters; 6 stands for never.
    caught = F.expr(f"left(translate(filter_order, translate('{FILTERS}', failed, ''), ''), 1)")
    gone_at = F.when(F.col("failed") == "", len(FILTERS) + 1).otherwise(F.expr("instr(filter_order, caught)"))
    steps = (
        runs.withColumn("caught", caught)
        .withColumn("gone_at", gone_at)
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
        .withColumn("letter", F.expr("substring(filter_order, step, 1)"))
    )
    here = F.col("gone_at") == F.col("step")
    parts = {
        "kept": F.col("gone_at") > F.col("step"),
        "removed": here,
        "redundant": F.col("failed").contains(F.col("letter")) & (F.col("gone_at") < F.col("step")),
        "unique_fails": F.col("failed") == F.col("letter"),
        "good_lost": here & F.col("good"),
        "toxic_lost": here & F.col("toxic"),
    }
    counted = steps.groupBy("part", "filter_order", "step", "letter").agg(
        *(F.sum(F.when(chosen, F.col("n")).otherwise(0)).alias(name) for name, chosen in parts.items())
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "letter"))
    return counted.select("part", "filter_order", "step", *parts, shapley.alias("shapley"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents by language."""
    return audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))

"""The lexicon: a text file of ``term,feeling[,ignored...]`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from moodtide.functions.text import fold_case
from moodtide.sources.tables import read_checked

LEXICON_LINES_SCHEMA = StructType([StructField("line_no", IntegerType()), StructField("line", StringType())])


def read_lexicon_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lexicon lines, numbered from 1 (a stored ``line_no, line`` table)."""
    return read_checked(spark, path, LEXICON_LINES_SCHEMA, "lexicon_lines")


def read_lexicon_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw lexicon lines from a plain text file, numbered from 1.

    The file is read whole so line order survives; a lexicon is a small
    hand-made list, so one task per file is right.
    """
    text = spark.read.text(path, wholetext=True)
    lines = F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n", -1)
    return text.select(F.posexplode(lines).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def parse_lexicon(lines: DataFrame) -> DataFrame:
    """One ``line_no, term, feel`` row per non-empty line.

    Split at every comma; the first two fields are lowercased, nothing is
    trimmed and later fields are ignored.  A non-empty line without a comma
    fails the job with its line number.
    """
    line = F.col("line")
    checked = lines.where(line != "").where(
        F.when(
            ~line.contains(","),
            F.raise_error(F.concat(F.lit("lexicon line "), F.col("line_no").cast("string"), F.lit(" has no comma"))),
        ).otherwise(F.lit(True))
    )
    fields = F.split(line, ",", -1)
    return checked.select(
        F.col("line_no").cast("int").alias("line_no"),
        fold_case(F.get(fields, 0)).alias("term"),
        fold_case(F.get(fields, 1)).alias("feel"),
    )


def resolve_lexicon(entries: DataFrame) -> DataFrame:
    """One feeling per term: the line with the largest number wins."""
    win = F.max_by(F.struct("feel", "line_no"), "line_no")
    return entries.groupBy("term").agg(win.alias("w")).select("term", "w.feel", "w.line_no")


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Parsed lexicon entries of a stored lexicon table, repeats kept."""
    return parse_lexicon(read_lexicon_lines(spark, path))


def load_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """The resolved lexicon ``term, feel, line_no``, ready to join on term."""
    return resolve_lexicon(read_lexicon(spark, path))

"""Reading corpus tables and drawing bounded labelled samples from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.config import run_folder
from moodtide.sources.tables import table_path

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, job: str, arrow_rows: int | None = None) -> DataFrame:
    """``df`` written once to a new folder of the shared checkpoint folder and
    read back, so that later steps neither repeat its work nor depend on executors.

    Files that were shuffled for it are removed as soon as it is written. Otherwise they
    stay until Spark's driver next collects garbage, and those of all steps add up.

    ``arrow_rows`` limits the rows that Python functions get at once. A Python worker keeps
    the room that its largest batch took, also while later steps run without it."""
    spark = df.sparkSession
    path = run_folder(spark, job)
    settings = {REMOVE_SHUFFLES: "true"}
    if arrow_rows:
        settings[ARROW_ROWS] = str(arrow_rows)
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def id_bucket(buckets: int, id_col: str = "doc_id") -> Column:
    """``crc32`` of the id written as text, modulo ``buckets``; null for a null id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % buckets


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_cols: list[str], per_value: int, max_chars: int
) -> list[tuple]:
    """At most ``per_value`` labelled texts for each value of the last label column.

    Rows are ``(text, *label_cols)`` in a fixed pseudo-random order of their
    ids. Rows with a null label, id or text are left out. A text longer than
    ``max_chars`` gives a slice of that length from a pseudo-random place, so
    the sample's size is bounded whatever the corpus holds.
    """
    known = labels.select("doc_id", *label_cols).dropna()
    order = [F.xxhash64("doc_id", F.lit(17)), F.col("doc_id")]
    parts = [
        known.filter(F.col(label_cols[-1]) == value).orderBy(*order).limit(per_value) for value in (0, 1)
    ]
    chosen = parts[0].unionByName(parts[1]).select("doc_id", F.struct(*label_cols).alias("label"))
    room = F.greatest(F.length("text") - max_chars, F.lit(0)) + 1
    rows = (
        docs.select("doc_id", "text")
        .filter(F.col("text").isNotNull())
        .join(F.broadcast(chosen), "doc_id")  # two rows per allowed sample row at most
        .select(
            "doc_id",
            F.substring("text", F.pmod(F.xxhash64("doc_id"), room).cast("int") + 1, F.lit(max_chars)).alias("text"),
            "label",
        )
        .orderBy(*order, "text")
        .limit(2 * per_value)
        .collect()
    )
    return [(r["text"], *r["label"]) for r in rows]

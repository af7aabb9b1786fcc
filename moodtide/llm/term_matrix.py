"""The sparse document-term matrix of a corpus, in shards.

A shard holds the rows of some documents in compressed form: the columns and
counts of all its non-zero cells, one row after the other, and where each row
starts. Columns are labelled with ids from one dictionary of the whole corpus.

The dictionary may be too large for any one task. So each shard is encoded with
its own words first. Then all shards' words are numbered together, and each shard
gets the ids of its words back as the labels of its columns. Cells never move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodtide.llm.corpus import stored

# Words in a shard, unless a single text has more.
SHARD_WORDS = 4_000_000
# Words of shards that are sorted together to be numbered, on average.
NUMBERED_TOGETHER = 250_000


def encode_shards(docs: DataFrame) -> DataFrame:
    """``words, docs, starts, columns, counts`` for each shard; ``columns`` are
    places in the shard's own ``words``."""
    kept = StructType([f for f in docs.schema if f.name != "text"])
    names = ["words", "docs", "starts", "columns", "counts"]
    schema = f"words array<string>, docs array<{kept.simpleString()}>, starts array<int>, columns array<int>, counts array<int>"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = batch.drop_columns(["text"]).to_struct_array()
            # Splits at runs of space, tab, line feed, vertical tab, form feed and carriage return.
            texts = pc.fill_null(batch.column("text"), "").cast(pa.large_string())
            found = pc.ascii_split_whitespace(texts)
            row = pc.list_parent_indices(found).to_numpy()
            found = found.flatten()
            real = pc.not_equal(found, "")  # blanks at the ends of a text leave an empty piece
            row, found = row[real.to_numpy(zero_copy_only=False)], found.filter(real)
            bounds = np.searchsorted(row, np.arange(len(batch) + 1))
            first = 0
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SHARD_WORDS, "right")) - 1)
                words = found[bounds[first] : bounds[last]].dictionary_encode()
                size = max(len(words.dictionary), 1)
                cells, counts = np.unique(
                    (row[bounds[first] : bounds[last]] - first) * size + words.indices.to_numpy(), return_counts=True
                )
                owner, columns = np.divmod(cells, size)
                values = [
                    words.dictionary.cast(pa.string()),
                    others[first:last],
                    pa.array(np.searchsorted(owner, np.arange(last - first + 1)), pa.int32()),
                    pa.array(columns, pa.int32()),
                    pa.array(counts, pa.int32()),
                ]
                lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in values]
                yield pa.RecordBatch.from_arrays(lists, names)
                first = last

    return docs.mapInArrow(encode, schema)


def document_term_matrix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The matrix's shards and their labels, both written to the shared folder.

    In a shard, ``docs`` holds the columns of ``docs`` other than ``text`` as structs,
    ``starts`` one number more than there are documents, ``columns`` and ``counts``
    the cells, and ``words`` the word of each column. ``labels`` has ``shard`` and
    ``word_ids``, the ids of those words in the whole corpus, which are close to
    gapless. Words are case-sensitive runs of characters other than ASCII white
    space. Null and empty texts have rows without cells; repeated rows are rows of
    their own; an empty table has no shards.
    """
    shards = stored(encode_shards(docs).withColumn("shard", F.monotonically_increasing_id()), "term-shards")
    entries = shards.select("shard", F.posexplode("words").alias("place", "word"))
    size = shards.agg(F.sum(F.size("words"))).first()[0] or 0
    parts = size // NUMBERED_TOGETHER + 1
    rank = F.dense_rank().over(Window.partitionBy("part").orderBy("word"))
    # The parts take turns: each has every so many ids.
    numbered = entries.withColumn("part", F.pmod(F.xxhash64("word"), F.lit(parts))).select(
        "shard", F.struct("place", ((rank - 1) * parts + F.col("part")).alias("word_id")).alias("column")
    )
    labels = numbered.groupBy("shard").agg(F.array_sort(F.collect_list("column"))["word_id"].alias("word_ids"))
    return shards, stored(labels, "term-labels")


def dictionary(shards: DataFrame, labels: DataFrame) -> DataFrame:
    """``word, word_id`` of every word of a matrix."""
    pairs = shards.join(labels, "shard").select(F.explode(F.arrays_zip("words", "word_ids")).alias("w"))
    return pairs.select(F.col("w.words").alias("word"), "w.word_ids").distinct().withColumnRenamed("word_ids", "word_id")


def row_totals(matrix: DataFrame) -> DataFrame:
    """The columns of ``docs``, ``n_words`` (the row's sum) and ``n_distinct``
    (its non-zero cells) for every document of the matrix."""

    @F.arrow_udf("array<struct<n_words:bigint,n_distinct:bigint>>")
    def totals(starts: pa.Array, counts: pa.Array) -> pa.Array:
        out = []
        for s, c in zip(starts, counts):
            s = s.values.to_numpy()
            sums = np.concatenate([[0], np.cumsum(c.values.to_numpy(), dtype=np.int64)]) if len(c) else np.zeros(1, np.int64)
            out.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(sums[s])), pa.array(np.diff(s).astype(np.int64))], names=["n_words", "n_distinct"]
            ))
        lengths = pa.array(np.cumsum([0, *map(len, out)], dtype=np.int32))
        return pa.ListArray.from_arrays(lengths, pa.concat_arrays(out))

    rows = matrix.select(F.explode(F.arrays_zip("docs", totals("starts", "counts").alias("totals"))).alias("r"))
    return rows.select("r.docs.*", "r.totals.*")

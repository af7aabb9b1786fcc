"""Drawing the documents that are most like a target, by importance resampling.

A document's features are its words and pairs of neighbouring words, hashed into
buckets. A bucket's gain tells how much commoner it is in the target's texts
than in all documents. A document weighs as much as its features gain on
average. Adding noise from a Gumbel distribution to the weights and taking the
greatest sums draws documents in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtide.llm.corpus import stored, table
from moodtide.llm.words import LETTERS, WordBatch, sums_between, word_batches

BUCKETS = 10_000
# Words are runs of digits, ASCII letters and characters outside ASCII.
WORD_BYTES = LETTERS | np.isin(np.arange(256), np.arange(48, 58))
MIN_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
# Bytes of a word up to which words are hashed together.
LONG_WORD = 64
# The CRC-32 register after each byte, from an empty one.
CRC_TABLE = np.array([~crc32(bytes([b ^ 255])) & 0xFFFFFFFF for b in range(256)], dtype=np.uint32) ^ np.uint32(0x00FFFFFF)


def crc32_on(before: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each ``data[start:end]``, continued from the one in ``before``.

    The spans go together, byte by byte, the longest ones first, so that those
    which still have a byte are always the first ones.
    """
    sizes = ends - starts
    order = np.argsort(-sizes)
    at = starts[order]
    longer = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(LONG_WORD), "right")
    crc = ~before[order]
    for k, n in enumerate(longer[: np.count_nonzero(longer)].tolist()):
        part = crc[:n]
        crc[:n] = CRC_TABLE[(part ^ data[at[:n] + k]) & 255] ^ (part >> 8)
    out = np.empty_like(crc)
    out[order] = ~crc
    for i in np.flatnonzero(sizes > LONG_WORD).tolist():
        out[i] = crc32(data[starts[i] + LONG_WORD : ends[i]], int(out[i]))
    return out


def feature_buckets(words: WordBatch, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every word, and of every pair of neighbours in one text,
    joined by a space, with the number of the pair's second word."""
    single = crc32_on(np.zeros(len(words.starts), np.uint32), words.lower, words.starts, words.ends)
    second = np.flatnonzero(words.text_of[1:] == words.text_of[:-1]) + 1
    spaced = ~single[second - 1]
    spaced = ~(CRC_TABLE[(spaced ^ 32) & 255] ^ (spaced >> 8))
    pairs = crc32_on(spaced, words.lower, words.starts[second], words.ends[second])
    return single % buckets, pairs % buckets, second


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket.

    Every task sends one row per bucket that it met, whatever it read; the
    driver gets one number per bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for words in word_batches(batch.column(0), WORD_BYTES):
                for found in feature_buckets(words, buckets)[:2]:
                    total += np.bincount(found, minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in sums.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in
    the corpus, every bucket counted once more, rounded down."""
    size = len(target)
    ratio = (target + 1.0) * (corpus.sum() + size) / ((corpus + 1.0) * (target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_features, weight``: the mean gain of each text's features,
    rounded down; 0 for a text without features."""

    @F.arrow_udf("n_features bigint, weight bigint")
    def weight(texts: pa.Array) -> pa.Array:
        sizes, means = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for words in word_batches(texts, WORD_BYTES):
            single, pairs, second = feature_buckets(words, len(gains))
            gained = gains[single]
            gained[second] += gains[pairs]
            n = np.maximum(2 * np.diff(words.first) - 1, 0)
            sizes.append(n)
            means.append(sums_between(gained, words.first) // np.maximum(n, 1))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(sizes)), pa.array(np.concatenate(means))], names=["n_features", "weight"]
        )

    return docs.select("doc_id", weight("text").alias("w")).select("doc_id", "w.*")


def noise(seed: int) -> F.Column:
    """Thousandths of a Gumbel-distributed number that depends on the seed and ``doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(even)))


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = DRAWN_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs``.

    Both tables need a column ``text``; other columns are not read. Of the
    documents with at least ``min_words`` words, ``percent`` of a hundred are
    drawn and ranked 1, 2, 3... by falling score, ties by the smaller id. The
    rank of all others is null. Null and empty texts have no features, weight 0
    and are never drawn, nor are rows without an id, whose score is null. Rows
    that share an id count as documents of their own. Without target texts every
    bucket is weighed against an empty target.

    Ranks come from counting documents per score, and scores are whole numbers
    within some tens of thousands. Only documents of one score are sorted
    together, which the noise keeps to less than one in 2,000.
    """
    gains = bucket_gains(bucket_counts(target), bucket_counts(docs))
    scored = stored(weigh(docs, gains).withColumn("score", F.col("weight") + noise(seed)), "target-scores")

    # A text of n words has n words and n - 1 pairs.
    able = F.col("score").isNotNull() & (F.col("n_features") >= 2 * min_words - 1)
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    per_score = scored.filter(able).groupBy("score").agg(F.count("*").alias("n"))
    drawn = F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100)
    above = per_score.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above"), drawn.alias("drawn"))

    place = F.row_number().over(Window.partitionBy("score", "able").orderBy("doc_id"))
    rank = F.when(F.col("able"), F.col("above") + F.col("place"))
    return (
        scored.withColumn("able", able)
        .withColumn("place", place)
        .join(above, "score", "left")
        .select("doc_id", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank"))
    )


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn for being like the benchmark's texts."""
    return draw_like_target(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))

"""Bloom filters that travel inside a query's plan, made of Spark's own functions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.llm.corpus import stored

BITS_PER_KEY = 8
HASHES = 4
# A filter is put together from segments of at most this many 64-bit words.
SEGMENT_WORDS = 1 << 13


def key_filter(keys: DataFrame, n_keys: int, seed: int = 0, most_words: int | None = None) -> Column:
    """Whether a row's columns, named as those of ``keys``, may equal one of its ``n_keys`` rows.

    True for every key, and for about one row in forty of all others. With
    ``most_words``, the filter never has more 64-bit words than that, and
    accepts more other rows when the keys are too many for it. Without keys,
    nothing is accepted. Keys must not be null.
    """
    words = n_keys * BITS_PER_KEY // 64 + 1
    if most_words:
        words = min(words, most_words)
    segments = -(-words // SEGMENT_WORDS)
    size = -(-words // segments)
    places = [F.pmod(F.xxhash64(*keys.columns, F.lit(seed), F.lit(k)), F.lit(segments * size * 64)) for k in range(HASHES)]

    set_bits = keys.select(F.explode(F.array(*places)).alias("place")).select(
        F.expr("place div 64").alias("word"), F.expr("shiftleft(1L, int(place % 64))").alias("bits")
    )
    every = keys.sparkSession.range(segments * size).select(F.col("id").alias("word"), F.lit(0).cast("bigint").alias("bits"))
    in_order = lambda place: F.sort_array(F.collect_list(F.struct(place, "bits")))["bits"].alias("bits")
    rows = (
        set_bits.union(every)
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(F.floor(F.col("word") / size).alias("segment"))
        .agg(in_order("word"))
        .agg(in_order("segment"))
    )
    bits = stored(rows, "key-filter").scalar()

    def is_set(place: Column) -> Column:
        word = F.floor(place / 64)
        segment = F.get(bits, F.floor(word / size).cast("int"))
        return F.getbit(F.get(segment, (word % size).cast("int")), (place % 64).cast("int")) == 1

    return reduce(lambda a, b: a & b, map(is_set, places))

"""Quality rules for texts, and removal of lines that a host repeats.

Two simple rules reject a text by itself: too few words, or too many words in
repeated three-word windows. Menus, footers and notices pass such rules, but
they recur on many pages of a host. So each text's lines are hashed, the
documents of the host that hold each line are counted, and lines in too large a
share of them are taken out. A document that has too little left is rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.llm.corpus import stored, table
from moodtide.llm.words import WordBatch, mix, span_hashes, sums_between, word_batches

MIN_WORDS = 50
# Share of a text's words that may lie in repeated three-word windows.
MAX_REPEATED_PERCENT = 50
# Share of its host's different texts in which a line may stand, and the number
# of texts in which it may stand on any host.
MAX_TEXTS_PERCENT = 1
MAX_TEXTS_PER_LINE = 10
# Share of its words that a document must keep when repeated lines are gone.
MIN_LEFT_PERCENT = 50
# Lines above the limit that are sent to every task; more are joined by a shuffle.
BROADCAST_LINES = 1_000_000

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
FACTS = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint", "n_repeat_words": "bigint"}
SCHEMA = ", ".join(f"{k} {v}" for k, v in FACTS.items()) + ", text_hash bigint, lines array<struct<line: bigint, words: int>>"


def _first_of_equals(keys: np.ndarray) -> np.ndarray:
    """Whether each key is the first one with its value."""
    first = np.zeros(len(keys), dtype=bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return first


def _repeated_words(words: WordBatch) -> np.ndarray:
    """Whether each word lies in a three-word window that its text has twice or more."""
    raw = span_hashes(words.data, words.starts, words.ends)
    marked = np.zeros(len(raw), dtype=bool)
    if len(raw) < 3:
        return marked
    text = words.text_of
    windows = raw[:-2] + mix(raw[1:-1] + np.uint64(1)) + mix(raw[2:] + np.uint64(2)) * np.uint64(3)
    places = np.flatnonzero(text[:-2] == text[2:])
    keys = mix(windows[places] + mix(text[places].astype(np.uint64) + np.uint64(7)))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    for places in (places[order[1:][same]], places[order[:-1][same]]):
        for k in range(3):
            marked[places + k] = True
    return marked


def _line_spans(words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, first byte and last byte of each line that has a word."""
    breaks = np.flatnonzero(words.data == 10)
    begins = np.union1d(words.bounds[:-1], breaks + 1)
    line = np.searchsorted(begins, words.starts, "right") - 1
    used, first_word = np.unique(line, return_index=True)
    stops = np.union1d(words.bounds[1:], breaks)
    return first_word, begins[used], stops[np.searchsorted(stops, words.starts[first_word], "right")]


def text_facts(texts: pa.Array) -> pa.Array:
    """The facts in ``SCHEMA`` for each text."""
    columns = {k: [] for k in FACTS}
    hashes, lines, counts, per_text = [], [], [], []
    for words in word_batches(texts):
        first, n = words.first, len(words)
        inside = np.zeros(len(words.data) + 1, dtype=np.int8)
        inside[words.starts] += 1
        inside[words.ends] -= 1
        inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
        line_word, line_start, line_end = _line_spans(words)
        line_text = words.text_of[line_word]
        own = mix(line_text.astype(np.uint64) + np.uint64(11))
        as_written = mix(span_hashes(words.data, line_start, line_end) + own)
        columns["n_words"].append(np.diff(first))
        columns["word_chars"].append(sums_between(inside & (words.data & 0xC0 != 0x80), words.bounds))
        columns["n_symbols"].append(sums_between(SYMBOLS[words.data], words.bounds))
        line_bounds = np.searchsorted(line_word, first)
        columns["n_dup_lines"].append(sums_between(~_first_of_equals(as_written), line_bounds))
        columns["n_repeat_words"].append(sums_between(_repeated_words(words), first))
        # A line counts as its words, whatever stands between them and in either case.
        ends = np.append(line_word[1:], len(words.starts))
        normal = span_hashes(words.hashes, line_word, ends)
        hashes.append(span_hashes(words.hashes, first[:-1], first[1:]))
        lines.append(normal)
        counts.append(ends - line_word)
        per_text.append(np.bincount(line_text, minlength=n))
    joined = lambda parts, kind: np.concatenate([*parts, np.zeros(0, dtype=np.int64)]).astype(kind)
    signed = lambda parts: np.concatenate([*parts, np.zeros(0, dtype=np.uint64)]).view(np.int64)
    entries = pa.StructArray.from_arrays([pa.array(signed(lines)), pa.array(joined(counts, np.int32))], names=["line", "words"])
    offsets = np.concatenate([[0], np.cumsum(joined(per_text, np.int64))]).astype(np.int32)
    arrays = [pa.array(joined(v, np.int64)) for v in columns.values()]
    arrays += [pa.array(signed(hashes)), pa.ListArray.from_arrays(offsets, entries)]
    return pa.StructArray.from_arrays(arrays, names=[*FACTS, "text_hash", "lines"])


def judge_quality(
    docs: DataFrame,
    host: str = "source",
    max_texts: int = MAX_TEXTS_PER_LINE,
    min_left_percent: int = MIN_LEFT_PERCENT,
    max_percent: float = MAX_TEXTS_PERCENT,
) -> DataFrame:
    """``doc_id`` with the text's facts, ``n_left`` words outside repeated lines,
    ``base_failed`` and ``kept`` for every row of ``docs``. A line is repeated if
    it stands in more than ``max_texts`` texts of its host and in more than
    ``max_percent`` of them.

    Copies of a text count once when a line's documents are counted, so a
    group of copies alone makes no line a repeated one. Null and empty texts
    have no words and fail. Rows without a host count as one host.
    """
    facts = F.arrow_udf(text_facts, SCHEMA)
    read = docs.select("doc_id", F.col(host).alias("host"), facts(F.col("text")).alias("f"))
    facts_table = stored(read.select(F.monotonically_increasing_id().alias("row"), "doc_id", "host", "f.*"), "line-facts")
    lines = facts_table.select("row", F.coalesce("host", F.lit("")).alias("host"), "text_hash", F.explode("lines").alias("l"))
    lines = lines.select("row", "host", "text_hash", "l.*")
    texts = facts_table.select(F.coalesce("host", F.lit("")).alias("host"), "text_hash").distinct()
    limit = F.col("host_texts") * max_percent / 100
    # Only hosts whose share is above the fixed number, each with many texts.
    large = stored(texts.groupBy("host").agg(F.count("*").alias("host_texts")).filter(limit > max_texts), "line-hosts")
    if large.count() <= BROADCAST_LINES:
        large = F.broadcast(large)
    repeated = stored(
        lines.groupBy("host", "line", "text_hash")
        .agg(F.lit(1).alias("one"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("texts"))
        .filter(F.col("texts") > max_texts)
        .join(large, "host", "left")
        .filter(F.col("host_texts").isNull() | (F.col("texts") > limit))
        .select("host", "line"),
        "line-repeats",
    )
    if repeated.count() <= BROADCAST_LINES:
        repeated = F.broadcast(repeated)
    gone = lines.join(repeated, ["host", "line"], "left_semi").groupBy("row").agg(F.sum("words").alias("n_gone"))
    left = F.col("n_words") - F.coalesce("n_gone", F.lit(0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        facts_table.join(gone, "row", "left")
        .withColumn("n_left", left)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (100 * left >= min_left_percent * F.col("n_words")))
        .select("doc_id", *FACTS, "base_failed", "kept", "n_left")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the quality rules on every document."""
    return judge_quality(table(spark, data_dir, "documents"))

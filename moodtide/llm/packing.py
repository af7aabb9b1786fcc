"""Packing tokenized documents into training sequences of a fixed length.

Which lengths share a sequence depends only on how many pieces there are of each
length. So the plan is made from those counts, at most one per token of a
sequence, and says for whole runs of pieces where they go: "the next 500 pieces
of length 1200 are each joined with one of length 2896". The pieces themselves
are numbered per length and placed by Spark.

The plan first fills sequences exactly: for each length from the longest down, it
looks for one other length, later for two and then three, that sum up to the gap,
and uses the combination as often as there are pieces. The rest is placed
best-fit: into the smallest gap that is large enough.
"""

from __future__ import annotations

import os
import re
import struct
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from moodtide.llm.bpe import WordCodec, byte_letters, shared_encoder
from moodtide.llm.corpus import stored, table

SEQUENCE_TOKENS = 4096
# Ends every document.
END_ID = 1
# Pieces of one length that are numbered in one task on average.
NUMBERED_TOGETHER = 100_000
# Pieces of text whose tokens one Python worker remembers, and words likewise. As many
# older ones stay until that number is reached again.
REMEMBERED = 400_000


class Remembered(dict):
    """Results of ``work`` by its argument, worked out when first asked for.

    Beyond ``most`` results, those that are not asked for again are forgotten.
    """

    def __init__(self, work: Callable[[str], bytes], most: int = REMEMBERED):
        super().__init__()
        self.work, self.most, self.older = work, most, {}

    def __missing__(self, key: str) -> bytes:
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        found = self.older.get(key)
        self[key] = found = self.work(key) if found is None else found
        return found


class BlankSplitEncoder:
    """Token ids of texts, for a vocabulary whose tokens never reach across blanks.

    Each different piece between blanks is split into words once, and each
    different word goes once to the merging model of the tokenizers library.
    Only space, tab and line feed count as blanks here; pieces are split at all
    others later.
    """

    WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")

    def __init__(self, spec: str):
        """``spec``: the vocabulary file's JSON text."""
        self.spec = spec

    def __reduce__(self):
        return shared_encoder, (type(self), self.spec)

    @cached_property
    def _codec(self) -> WordCodec:
        return WordCodec(self.spec)

    @cached_property
    def _model(self) -> models.Model:
        return Tokenizer.from_str(self.spec).model

    @cached_property
    def _letters(self) -> dict[int, str]:
        """The vocabulary's stand-in for each byte."""
        return {ord(byte): letter for letter, byte in byte_letters().items()}

    @cached_property
    def _pieces(self) -> Remembered:
        return Remembered(self._encode_piece)

    @cached_property
    def _words(self) -> Remembered:
        return Remembered(self._encode_word)

    def _encode_word(self, word: str) -> bytes:
        if word in self._codec.specials:
            return struct.pack("<I", self._codec.specials[word])
        if not (word.isascii() and word.isprintable()):
            word = word.encode().decode("latin-1").translate(self._letters)
        found = [t.id for t in self._model.tokenize(word)]
        return struct.pack(f"<{len(found)}I", *found)

    def _encode_piece(self, piece: str) -> bytes:
        # Special tokens are made of ASCII signs, but are not split.
        if piece.isascii() and piece.isprintable() and "<|" not in piece:
            words = self.WORDS.findall(piece.lower())
        else:
            words = self._codec.split(piece)
        return b"".join([self._words[w] for w in words])

    def encode(self, text: str | None) -> np.ndarray:
        """Unsigned 32-bit ids. Null counts as empty."""
        pieces = (text or "").replace("\n", " ").replace("\t", " ").split(" ")
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, pieces)), dtype="<u4")


def cut_tokens(docs: DataFrame, encoder: BlankSplitEncoder, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's ids and
    ``end_id``, cut into pieces of ``size`` tokens; the last one may be shorter."""

    @F.arrow_udf("array<struct<start:bigint,length:bigint,ids_crc32:bigint>>")
    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            ids = np.append(encoder.encode(text.as_py()), np.uint32(end_id)).astype("<u4")
            parts = [(a, ids[a : a + size]) for a in range(0, len(ids), size)]
            out.append([{"start": a, "length": len(p), "ids_crc32": crc32(p.tobytes())} for a, p in parts])
        return pa.array(out, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "ids_crc32")])))

    return docs.select("doc_id", F.posexplode(cut("text")).alias("piece", "p")).select("doc_id", "piece", "p.*")


def number_pieces(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``number``, which counts the pieces of each length from 0.

    The order has no meaning, but stays the same when a task runs again; only
    equal rows may swap their numbers. A hash deals the pieces to parts, so that
    a length that most documents share is numbered in many tasks.
    """
    columns = pieces.columns
    parts = pieces.count() // NUMBERED_TOGETHER + 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(*columns), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        dealt.groupBy("length", "part")
        .agg(F.count("*").alias("n"))
        .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    )
    place = F.row_number().over(Window.partitionBy("length", "part").orderBy(*columns))
    return (
        dealt.withColumn("place", place)
        .join(firsts, ["length", "part"])
        .select(*columns, (F.col("first") + F.col("place") - 1).alias("number"))
    )


class PackingPlan:
    """Where the pieces of each length go.

    ``runs`` holds ``(length, first, each, sequence, offset)``: from number
    ``first`` on, ``each`` pieces of that length at a time go into ``sequence``
    and the ones after it, side by side from ``offset`` on, until the next run
    of that length begins.
    """

    def __init__(self, counts: dict[int, int], size: int = SEQUENCE_TOKENS):
        """``counts``: the number of pieces of each length from 1 to ``size``."""
        self.size = size
        self.left = np.zeros(size + 1, dtype=np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.placed = np.zeros(size + 1, dtype=np.int64)
        self.there = self.left > 0
        # For each sum, how many ordered pairs of lengths that are still there make it.
        self.pairs = np.convolve(self.there.astype(np.int64), self.there.astype(np.int64))[: size + 1]
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []
        self._fill_exactly()
        self._best_fit()

    def _place(self, length: int, each: int, sequence: int, n: int, offset: int) -> None:
        """``each`` pieces of a length into each of ``n`` sequences from ``sequence`` on."""
        if not n:
            return
        self.runs.append((length, int(self.placed[length]), each, sequence, offset))
        self.placed[length] += each * n
        self.left[length] -= each * n
        if self.there[length] and not self.left[length]:
            # The pairs that this length made with itself and, twice, with the others.
            self.there[length] = False
            others = np.flatnonzero(self.there[: self.size + 1 - length])
            self.pairs[others + length] -= 2
            if 2 * length <= self.size:
                self.pairs[2 * length] -= 1

    def _sums(self, gap: int, parts: int) -> Iterator[tuple[int, ...]]:
        """``parts`` lengths (one, two or three) that sum up to ``gap``, the most
        even ones first, which saves short pieces for small gaps."""
        if parts == 1 and self.there[gap]:
            yield (gap,)
        elif parts == 2:
            yield from self._pair_sums(gap)
        elif parts == 3:
            thirds = np.flatnonzero(self.there[1:gap] & (self.pairs[gap - 1 : 0 : -1] > 0)) + 1
            for a in thirds[thirds >= gap / 3].tolist():
                for pair in self._pair_sums(gap - a):
                    yield (a, *pair)

    def _pair_sums(self, total: int) -> Iterator[tuple[int, int]]:
        if self.pairs[total]:
            half = (total + 1) // 2
            longer = np.flatnonzero(self.there[half:total] & self.there[total - half : 0 : -1]) + half
            for a in longer.tolist():
                yield a, total - a

    def _fill_exactly(self) -> None:
        self._place(self.size, 1, 0, int(self.left[self.size]), 0)
        self.sequences = int(self.placed[self.size])
        for parts in (1, 2, 3):
            for length in range(self.size - 1, 0, -1):
                while self.left[length] and (found := self._exact(length, parts)):
                    needed, n = found
                    offset = 0
                    for x, k in needed.items():
                        self._place(x, k, self.sequences, n, offset)
                        offset += k * x
                    self.sequences += n

    def _exact(self, length: int, parts: int) -> tuple[Counter, int] | None:
        """The pieces of a sequence that ``length`` and ``parts`` others fill,
        and how many such sequences there are pieces for."""
        for others in self._sums(self.size - length, parts):
            needed = Counter((length, *others))
            if n := min(int(self.left[x]) // k for x, k in needed.items()):
                return needed, n
        return None

    def _best_fit(self) -> None:
        # Runs of sequences (first one, number, tokens in each) by the gap that is left in each.
        open_runs: list[list[tuple[int, int, int]]] = [[] for _ in range(self.size + 1)]
        for length in range(self.size, 0, -1):
            while left := int(self.left[length]):
                gap = next((g for g in range(length, self.size) if open_runs[g]), self.size)
                each = min(gap // length, left)
                if gap == self.size:
                    first, n, used = self.sequences, left // each, 0
                    self.sequences += n
                else:
                    first, n, used = open_runs[gap].pop()
                    filled = min(n, left // each)
                    if filled < n:
                        open_runs[gap].append((first + filled, n - filled, used))
                    n = filled
                self._place(length, each, first, n, used)
                open_runs[gap - each * length].append((first, n, used + each * length))

    def place(self, pieces: DataFrame) -> DataFrame:
        """``pieces`` with ``sequence_id`` and ``offset``, by the columns
        ``length`` and ``number``, which counts the pieces of a length from 0."""
        runs = np.array(sorted(self.runs), dtype=np.int64).reshape(-1, 5)
        starts, lengths = runs[:, 1], runs[:, 0]
        bounds = np.searchsorted(lengths, np.arange(self.size + 2))

        @F.arrow_udf("sequence_id bigint, offset bigint")
        def find(length: pa.Array, number: pa.Array) -> pa.Array:
            length, number = length.to_numpy(), number.to_numpy()
            run = np.zeros(len(length), dtype=np.int64)
            for x in np.unique(length).tolist():
                low, high = bounds[x], bounds[x + 1]
                rows = length == x
                run[rows] = low + np.searchsorted(starts[low:high], number[rows], "right") - 1
            _, first, each, sequence, offset = runs[run].T
            turn, place = np.divmod(number - first, each)
            return pa.StructArray.from_arrays(
                [pa.array(sequence + turn), pa.array(offset + place * length)], names=["sequence_id", "offset"]
            )

        return pieces.withColumn("at", find("length", "number")).select(
            *[c for c in pieces.columns if c != "number"], "at.*"
        )


def pack_documents(docs: DataFrame, encoder: BlankSplitEncoder, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` for every
    piece of every row of ``docs``.

    Reads only ``doc_id`` and ``text``. Null and empty texts are one piece that
    holds the end token alone. Rows with the same or no id are packed each on
    its own. An empty table gives no pieces. The driver sees the number of
    pieces of each length, never the pieces.
    """
    pieces = stored(cut_tokens(docs, encoder, size), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    return PackingPlan(counts, size).place(number_pieces(pieces))


def pack_corpus(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 tokens.

    ``tokenizer_dir`` holds the vocabulary ``word_bpe_49k.json`` and defaults to
    the environment's TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = BlankSplitEncoder(f.read())
    return pack_documents(table(spark, data_dir, "documents"), encoder)

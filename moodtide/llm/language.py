"""Telling the language of a text with a recurrent network over its bytes.

Two gated recurrent networks read each word, one from either end, and together
label every byte with a language. The labels' probabilities, averaged over all
letters of a text, are the text's. A word's labels are the same wherever it
stands, so each different word of a batch is read once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtide.llm.corpus import id_bucket, stored, table
from moodtide.llm.gru import Adam, Gru, softmax
from moodtide.llm.words import LOWER, WordBatch, sums_between, word_batches

# A fold of the documents whose languages are never learned from.
FOLDS, HELD_OUT = 4, 2
# Texts to learn from: at most this many of a language, and this many in all, which
# all languages share evenly; at most this many characters of each.
SAMPLE_PER_LANGUAGE = 600
SAMPLE_TEXTS = 12_000
SAMPLE_CHARS = 2000
STATE = 16
STEPS, WORDS_PER_STEP = 900, 1024
# A longer word is read in pieces of this many bytes.
PIECE = 24
# Probabilities that are remembered for words already read, and those worked on at once.
REMEMBERED = 1 << 21
AT_ONCE = 1 << 17
UNKNOWN = "und"

LETTER = regex.compile(r"\p{L}")
IS_LETTER = (np.arange(256) >= 128) | ((np.arange(256) >= 97) & (np.arange(256) <= 122))


def _pieces(words: WordBatch, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and lengths of the chosen words' pieces, and which word each belongs to."""
    sizes = words.ends[chosen] - words.starts[chosen]
    parts = (sizes + PIECE - 1) // PIECE
    owner = np.repeat(np.arange(len(chosen)), parts)
    offset = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * PIECE
    return words.starts[chosen][owner] + offset, np.minimum(sizes[owner] - offset, PIECE), owner


@dataclass
class LanguageNetwork:
    languages: list[str]
    forward: Gru
    backward: Gru
    out_forward: np.ndarray
    out_backward: np.ndarray
    bias: np.ndarray
    _known: tuple[np.ndarray, np.ndarray] | None = field(default=None, repr=False)

    @classmethod
    def fit(cls, texts: list[str], languages: list[str], steps: int = STEPS) -> LanguageNetwork:
        """Learn to label each byte with its text's language. Every language
        gets the same weight, whatever number of texts it has."""
        names = sorted(set(languages))
        random = np.random.default_rng(3)
        draw = lambda: random.normal(0, 0.1, (STATE, len(names))).astype(np.float32)
        net = cls(names, Gru.random(256, STATE, random), Gru.random(256, STATE, random), draw(), draw(), np.zeros(len(names), np.float32))
        words = next(word_batches(pa.array(["\n".join(texts)])), None)
        if words is None or not len(words.starts) or len(names) < 2:
            return net
        sizes = np.array([len(t.encode()) + 1 for t in texts])
        starts, lengths, owner = _pieces(words, np.arange(len(words.starts)))
        label = np.array([names.index(x) for x in languages])[np.searchsorted(np.cumsum(sizes), starts, "right")]
        share = 1 / np.bincount(label, minlength=len(names))[label]
        chance = share * lengths
        by_length = [np.flatnonzero(lengths == n) for n in range(PIECE + 1)]
        weight = np.array([chance[rows].sum() for rows in by_length])
        adam = Adam([*net.forward.parameters, *net.backward.parameters, net.out_forward, net.out_backward, net.bias], 0.02)
        cumulative = [np.cumsum(share[rows]) for rows in by_length]
        for step in range(steps):
            n = random.choice(PIECE + 1, p=weight / weight.sum())
            at = np.searchsorted(cumulative[n], random.random(WORDS_PER_STEP) * cumulative[n][-1])
            rows = by_length[n][np.minimum(at, len(by_length[n]) - 1)]
            adam.rate = 0.02 * (1 - step / steps) + 0.001
            adam.update(net._gradients(words.lower[starts[rows] + np.arange(n)[:, None]], label[rows]))
        return net

    def _gradients(self, x: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        none = np.zeros((x.shape[1], STATE), dtype=np.float32)
        kept_f, kept_b = [], []
        f = self.forward.run(x, none, kept_f)
        b = self.backward.run(x[::-1], none, kept_b)[::-1]
        d = softmax(f @ self.out_forward + b @ self.out_backward + self.bias)
        d[:, np.arange(len(label)), label] -= 1
        d /= x.size
        flat = d.reshape(-1, d.shape[-1])
        return [
            *self.forward.gradients(x, kept_f, d @ self.out_forward.T),
            *self.backward.gradients(x[::-1], kept_b, (d @ self.out_backward.T)[::-1]),
            f.reshape(-1, STATE).T @ flat,
            b.reshape(-1, STATE).T @ flat,
            flat.sum(axis=0),
        ]

    def label(self, x: np.ndarray) -> np.ndarray:
        """Probabilities (place, word, language) for the bytes ``x`` (place, word)."""
        none = np.zeros((x.shape[1], STATE), dtype=np.float32)
        f, b = self.forward.run(x, none), self.backward.run(x[::-1], none)[::-1]
        return softmax(f @ self.out_forward + b @ self.out_backward + self.bias)

    def _read(self, words: WordBatch, chosen: np.ndarray) -> np.ndarray:
        """For each chosen word, the labels' probabilities summed over its letters."""
        starts, lengths, owner = _pieces(words, chosen)
        sums = np.zeros((len(starts), len(self.languages)), dtype=np.float32)
        step = max(16, min(1024, AT_ONCE // (PIECE * max(1, len(self.languages)))))
        for n in np.unique(lengths):
            same = np.flatnonzero(lengths == n)
            for a in range(0, len(same), step):
                rows = same[a : a + step]
                x = words.lower[starts[rows] + np.arange(n)[:, None]]
                sums[rows] = np.einsum("twk,tw->wk", self.label(x), IS_LETTER[x].astype(np.float32))
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        return np.add.reduceat(sums, first, axis=0) if len(first) else sums

    def word_sums(self, words: WordBatch) -> np.ndarray:
        """The same for every word of the batch; known words are looked up."""
        if self._known is None:
            # A power of two, so that the last bits of a word's hash give its slot.
            slots = 1 << (REMEMBERED // max(1, len(self.languages))).bit_length() - 1
            self._known = np.zeros(slots, np.uint64), np.zeros((slots, len(self.languages)), np.float32)
        keys, values = self._known
        hashes, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        slots = hashes & np.uint64(len(keys) - 1)
        found = values[slots]
        new = np.flatnonzero(keys[slots] != hashes)
        found[new] = self._read(words, first[new])
        keys[slots[new]], values[slots[new]] = hashes[new], found[new]
        return found[which]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """A row per text; all zero for a text without a word that has a letter."""
        rows = [np.zeros((0, len(self.languages)))]
        for words in word_batches(texts):
            sums = self.word_sums(words)
            total = np.column_stack([sums_between(sums[:, k], words.first) for k in range(sums.shape[1])])
            rows.append(total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9))
        return np.concatenate(rows)

    def column(self, text: Column) -> Column:
        """A struct of ``lang_pred``, ``und`` for null and texts without a letter,
        and its ``score``, the probability of that language."""

        @F.arrow_udf("lang_pred string, score double")
        def predict(batch: pa.Array) -> pa.Array:
            p = self.probabilities(batch)
            has_letter = np.array([t is not None and LETTER.search(t) is not None for t in batch.to_pylist()], dtype=bool)
            known = has_letter & bool(self.languages)
            best = p.argmax(axis=1) if self.languages else np.zeros(len(p), dtype=int)
            names = np.where(known, np.array([*self.languages, UNKNOWN], dtype=object)[best], UNKNOWN)
            score = np.where(known, p.max(axis=1, initial=0), 0.0).clip(0, 1)
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], names=["lang_pred", "score"])

        return predict(text)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": None}


def learn_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, steps: int = STEPS) -> LanguageNetwork:
    """Fit on texts of ``docs`` with a known ``lang``, spread evenly over the ids.

    Every language is learned. The more there are, the fewer texts of each.
    """
    known = docs.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = stored(known.groupBy("lang").agg(F.count("*").alias("n")), "languages")
    languages = counts.count()
    if not languages:
        return LanguageNetwork.fit([], [])
    each = max(1, min(per_language, SAMPLE_TEXTS // languages))
    # A little more than needed, so that chance seldom leaves a common language short; a rare one is taken whole.
    share = F.when(F.col("n") <= 20 * each, 1.0).otherwise(1.3 * each / F.col("n") + 10 / F.col("n"))
    room = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    part = F.substring("text", F.pmod(F.xxhash64("doc_id"), room).cast("int") + 1, F.lit(SAMPLE_CHARS))
    first = Window.partitionBy("lang").orderBy("order", "doc_id", "text")
    rows = (
        known.join(F.broadcast(counts), "lang")  # one row per language
        .withColumn("order", F.xxhash64("doc_id", F.lit(23)))
        .filter(F.pmod("order", F.lit(1 << 20)) < share * (1 << 20))
        .select("lang", "order", "doc_id", part.alias("text"))
        .withColumn("place", F.row_number().over(first))
        .filter(F.col("place") <= each)
        .orderBy("lang", "place")
        .select("lang", "text")
        .collect()
    )
    return LanguageNetwork.fit([r["text"] for r in rows], [r["lang"] for r in rows], steps)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned without the held-out fold.

    Repeated rows get equal predictions. Without any known language, all are ``und``.
    """
    docs = table(spark, data_dir, "documents")
    bucket = id_bucket(FOLDS)
    net = learn_languages(docs.filter(bucket != HELD_OUT))
    return docs.select(
        "doc_id", F.coalesce(bucket == HELD_OUT, F.lit(False)).alias("held_out"), net.column(F.col("text")).alias("p")
    ).select("doc_id", "held_out", "p.*")

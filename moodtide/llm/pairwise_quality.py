"""Text quality learned from preferences between documents (Bradley-Terry).

Each document has a score, a linear function of simple facts about its text.
The probability that one document is preferred to another is the logistic
function of the difference of their scores, so the weights are learned from
pairs of a better and a worse document. The cut between good and bad is then
the quantile of all labelled documents' scores that parts them best.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.llm.corpus import id_bucket, labelled_sample, table
from moodtide.llm.words import WordBatch, span_hashes, sums_between, word_batches

# Labelled rows to learn from: at most this many good ones and this many bad
# ones, and at most this many characters of each.
SAMPLE_PER_VALUE = 3000
SAMPLE_CHARS = 20_000
PAIRS = 30_000
# Steps between the least and the greatest possible score at which a cut may lie.
LEVELS = 100_000
# A document counts as good from this score on.
GOOD = 0.3
# A fold of the documents whose labels are never learned from.
FOLDS, HELD_OUT = 5, 0

_code = np.arange(256)
CHARACTERS = {
    "capitals": (_code >= 65) & (_code <= 90),
    "letters": ((_code >= 97) & (_code <= 122)) | (_code >= 128),
    "digits": (_code >= 48) & (_code <= 57),
    "stops": np.isin(_code, np.frombuffer(b".,;:", dtype=np.uint8)),
    "marks": np.isin(_code, np.frombuffer(b"!?", dtype=np.uint8)),
    "bars": _code == ord("|"),
    "symbols": np.isin(_code, np.frombuffer(b"#*$%&<>=@^~_{}[]\\", dtype=np.uint8)),
    "breaks": _code == 10,
}
# Each share gives three features, which saturate at different places.
SATURATION = (0.02, 0.1, 0.5)


def text_features(words: WordBatch) -> np.ndarray:
    """A row of features, each from 0 to 1, for every text of the batch."""
    n_bytes = np.maximum(np.diff(words.bounds), 1)
    n_words = np.diff(words.first)
    shares = [sums_between(kind[words.data], words.bounds) / n_bytes for kind in CHARACTERS.values()]
    hashes = span_hashes(words.data, words.starts, words.ends)
    text = words.text_of
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    shares.append(sums_between(again, words.first) / np.maximum(n_words, 1))
    distinct = np.unique(hashes ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    fresh = np.zeros(len(hashes), dtype=bool)
    fresh[distinct] = True
    # Long texts repeat more words, so the number of different ones is compared with a root.
    rich = np.minimum(sums_between(fresh, words.first) / np.maximum(n_words, 1) ** 0.75, 1)
    lengths = sums_between(words.ends - words.starts, words.first) / np.maximum(n_words, 1)
    columns = [s / (s + k) for s in shares for k in SATURATION]
    columns += [rich, lengths / (lengths + 6.0), n_words / (n_words + 20.0), n_words / (n_words + 200.0)]
    return np.column_stack(columns)


def features_of(texts: pa.Array) -> np.ndarray:
    rows = [text_features(words) for words in word_batches(texts)]
    return np.concatenate(rows) if rows else np.zeros((0, 3 * (len(CHARACTERS) + 1) + 4))


@dataclass
class PairwiseQuality:
    """Score = logistic(``scale`` * (features @ weights - cut)), moved so that
    the cut gets the score ``GOOD``."""

    weights: np.ndarray
    cut: float
    scale: float

    @classmethod
    def fit(cls, texts: list[str], good: np.ndarray, pairs: int = PAIRS, steps: int = 600) -> PairwiseQuality:
        """Learn from pairs of a good and a bad text, drawn at random.

        Without texts of both kinds, all texts get one score, which says what
        kind there was (good if there was none).
        """
        x = features_of(pa.array(texts, pa.string()))
        better, worse = np.flatnonzero(good == 1), np.flatnonzero(good == 0)
        if not len(better) or not len(worse):
            return cls(np.zeros(x.shape[1]), 1.0 if len(worse) else -1.0, 2.0)
        random = np.random.default_rng(5)
        spread = x.std(axis=0) + 1e-3
        d = (x[random.choice(better, pairs)] - x[random.choice(worse, pairs)]) / spread
        w, m, v = (np.zeros(x.shape[1]) for _ in range(3))
        for step in range(1, steps + 1):
            part = d[random.integers(0, pairs, 2048)]
            g = -part.T @ (1 / (1 + np.exp(part @ w))) / len(part) + 1e-4 * w
            m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
            w -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w /= spread
        scores = x @ w
        levels, level = np.unique(scores, return_inverse=True)
        counts = [np.bincount(level[kind], minlength=len(levels)) for kind in (better, worse)]
        return cls(w, cls._quantile_cut(levels, *counts), 1 / max(float(scores.std()), 1e-6))

    @staticmethod
    def _quantile_cut(levels: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
        """The score that parts the two kinds with the least mean error rate, in
        the middle of its gap. ``good`` and ``bad`` count the texts at each of the
        ascending ``levels``."""
        wrong = np.cumsum(good) / good.sum() - np.cumsum(bad) / bad.sum()
        best = int(np.argmin(wrong[:-1])) if len(levels) > 1 else 0
        return float(levels[best : best + 2].mean())

    def with_cut_from(self, docs: DataFrame, labels: DataFrame) -> PairwiseQuality:
        """The same weights with the cut that suits every labelled text best.

        Texts are scored where they are; only ids and levels are shuffled, and
        at most ``LEVELS`` counts are collected.
        """
        # Features lie between 0 and 1, which bounds the scores.
        low, high = self.weights[self.weights < 0].sum(), self.weights[self.weights > 0].sum()
        if low == high:
            return self
        step = (high - low) / LEVELS

        @F.arrow_udf("int")
        def level(texts: pa.Array) -> pa.Array:
            return pa.array(((features_of(texts) @ self.weights - low) / step).astype(np.int32))

        known = labels.select("doc_id", "quality").filter("quality in (0, 1)")
        rated = docs.filter("text is not null").select("doc_id", level("text").alias("level")).join(known, "doc_id")
        found = rated.groupBy("level").agg(F.sum("quality"), F.sum(1 - F.col("quality"))).orderBy("level").collect()
        levels, good, bad = np.array(found, dtype=float).reshape(-1, 3).T
        if not good.sum() or not bad.sum():
            return self
        return replace(self, cut=self._quantile_cut(low + (levels + 0.5) * step, good, bad))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1, higher for better texts."""
        z = self.scale * (features_of(texts) @ self.weights - self.cut) * 2 + np.log(GOOD / (1 - GOOD))
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def column(self, text: Column) -> Column:
        @F.arrow_udf("double")
        def score(batch: pa.Array) -> pa.Array:
            return pa.array(self.scores(batch))

        return score(text)


def learn_quality(docs: DataFrame, labels: DataFrame) -> PairwiseQuality:
    """Fit on ``labels`` (``doc_id, quality`` with 1 for good and 0 for bad): the
    weights on a bounded sample, the cut on every labelled text."""
    sample = labelled_sample(docs, labels, ["quality"], SAMPLE_PER_VALUE, SAMPLE_CHARS)
    model = PairwiseQuality.fit([s[0] for s in sample], np.array([s[1] for s in sample], dtype=int))
    return model.with_cut_from(docs, labels)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned without the held-out fold.

    Null texts count as empty ones. Repeated rows get equal scores.
    """
    docs = table(spark, data_dir, "documents")
    bucket = id_bucket(FOLDS)
    model = learn_quality(docs, table(spark, data_dir, "labels").filter(bucket != HELD_OUT))
    return docs.select(
        "doc_id", F.coalesce(bucket == HELD_OUT, F.lit(False)).alias("held_out"), model.column(F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= GOOD).cast("int"))

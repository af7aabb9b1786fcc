"""Toxicity by a chain of linear classifiers.

The categories are predicted one after another. Each category's model sees
the words of the text and the probabilities that the earlier models gave, so
it can learn how categories go together. While training, those earlier
probabilities come from models that did not see the row (out of fold), as
they will for new texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.llm.corpus import labelled_sample, table
from moodtide.llm.words import LETTERS, WordBatch, mix, span_hashes, word_batches

# Lengths in bytes of the word beginnings that count as stems.
STEMS = (4, 5, 7)

# Labelled rows to learn from: at most this many with and without the last
# category, and at most this many characters of each.
SAMPLE_PER_VALUE = 3000
SAMPLE_CHARS = 20_000
WORDS_PER_CATEGORY = 1500
# Least gain in log-likelihood by which a word must tell a category apart. By
# chance one word in some ten million gets this far, so a large vocabulary adds none.
MIN_GAIN = 14.0
THRESHOLD = 0.5


def text_words(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and of their beginnings, each with its text's number:
    an insult is known by its stem whatever ending it takes."""
    hashes, texts = [words.hashes], [words.text_of]
    sizes = words.ends - words.starts
    for n in STEMS:
        longer = sizes > n
        starts = words.starts[longer]
        hashes.append(mix(span_hashes(words.lower, starts, starts + n) + np.uint64(n)))
        texts.append(words.text_of[longer])
    return np.concatenate(hashes), np.concatenate(texts)


def _sigmoid(z):
    return 1.0 / (1.0 + np.exp(-np.clip(z, -30.0, 30.0)))


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 150, rate: float = 0.3, l2: float = 1e-4) -> np.ndarray:
    """Weights of an L2-regularised logistic regression (Adagrad, full batches)."""
    w = np.zeros(x.shape[1], dtype=x.dtype)
    seen = np.full(x.shape[1], 1e-8, dtype=x.dtype)
    y = y.astype(x.dtype)
    for _ in range(steps):
        g = x.T @ (_sigmoid(x @ w) - y) / len(y) + l2 * w
        seen += g * g
        w -= rate * g / np.sqrt(seen)
    return w


def informative_words(hashes: np.ndarray, texts: np.ndarray, y: np.ndarray, limit: int) -> np.ndarray:
    """Words whose presence tells most about ``y``, among words in at least five
    texts. Each word must stand once for each text that has it."""
    words, which, total = np.unique(hashes, return_inverse=True, return_counts=True)
    within = np.bincount(which, weights=y[texts], minlength=len(words))
    n, pos = len(y), float(y.sum())
    gain = np.zeros(len(words))
    for seen, expected in (
        (within, total * pos / n),
        (total - within, total * (n - pos) / n),
        (pos - within, (n - total) * pos / n),
    ):
        real = (seen > 0) & (expected > 0)
        gain[real] += seen[real] * np.log(seen[real] / expected[real])
    gain[total < 5] = 0
    order = np.lexsort((words, -gain))[:limit]
    return words[order[gain[order] >= MIN_GAIN]]


@dataclass
class ToxicityChain:
    """One linear model per category, in chain order."""

    categories: list[str]
    vocabulary: np.ndarray
    weights: list[np.ndarray]

    @classmethod
    def fit(cls, texts: list[str], labels: np.ndarray, categories: list[str], folds: int = 3) -> ToxicityChain:
        """``labels`` has a row per text and a 0/1 column per category."""
        if not texts:
            none = [np.zeros(1 + k) for k in range(len(categories))]
            return cls(list(categories), np.zeros(0, dtype=np.uint64), none)
        pairs, before = [], 0
        for words in word_batches(pa.array(texts, pa.string()), LETTERS):
            hashes, owner = text_words(words)
            pairs.append(np.unique(np.rec.fromarrays([hashes, owner + before])))
            before += len(words)
        hashes, owner = (np.concatenate([p[f] for p in pairs]) for f in ("f0", "f1"))
        chosen = [informative_words(hashes, owner, labels[:, k], WORDS_PER_CATEGORY) for k in range(len(categories))]
        chain = cls(list(categories), np.unique(np.concatenate(chosen)), [])
        x = np.zeros((len(texts), len(chain.vocabulary) + 1 + len(categories)), dtype=np.float32)
        x[:, 0] = 1.0
        at, known = chain._places(hashes)
        x[owner[known], at[known] + 1] = 1.0
        fold = np.arange(len(texts)) % folds
        for k in range(len(categories)):
            y, own = labels[:, k], 1 + len(chain.vocabulary) + k
            chain.weights.append(fit_logistic(x[:, :own], y))
            for f in range(folds if k + 1 < len(categories) else 0):
                if (fold == f).any() and (fold != f).any():
                    x[fold == f, own] = _sigmoid(x[fold == f, :own] @ fit_logistic(x[fold != f, :own], y[fold != f]))
        return chain

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place in the vocabulary, and whether it is there at all."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), dtype=np.int64), np.zeros(len(hashes), dtype=bool)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return at, self.vocabulary[at] == hashes

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """A row per text, a column per category. No text: the models' constants."""
        size = len(self.vocabulary) + 1
        table = np.column_stack([w[:size] for w in self.weights]).astype(np.float64)
        parts = [np.zeros((0, len(self.categories)))]
        for words in word_batches(texts, LETTERS):
            hashes, owner = text_words(words)
            at, known = self._places(hashes)
            owner, at = np.divmod(np.unique(owner[known] * size + at[known]), size)
            sums = [np.bincount(owner, weights=table[at + 1, k], minlength=len(words)) for k in range(table.shape[1])]
            parts.append(np.column_stack(sums) + table[0])
        out = np.concatenate(parts)
        for k, w in enumerate(self.weights):
            out[:, k] = _sigmoid(out[:, k] + out[:, :k] @ w[size:])
        return out

    def column(self, text: Column) -> Column:
        """A struct column with each category's probability."""
        fields = [pa.field(c, pa.float64()) for c in self.categories]

        @F.arrow_udf(", ".join(f"`{c}` double" for c in self.categories))
        def score(batch: pa.Array) -> pa.Array:
            p = self.probabilities(batch)
            return pa.StructArray.from_arrays([pa.array(p[:, k]) for k in range(p.shape[1])], fields=fields)

        return score(text)


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityChain:
    """Fit the chain on ``labels`` (``doc_id, quality, toxic``): first whether a
    text is low-grade writing, then whether it is toxic."""
    sample = labelled_sample(docs, labels, ["quality", "toxic"], SAMPLE_PER_VALUE, SAMPLE_CHARS)
    y = np.array([(1 - quality, toxic) for _, quality, toxic in sample], dtype=float).reshape(-1, 2)
    return ToxicityChain.fit([s[0] for s in sample], y, ["low_grade", "toxicity"])


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both probabilities of every document and whether it counts as toxic.

    Null and empty texts are not toxic. Repeated rows are scored alike, each
    in a row of its own.
    """
    docs = table(spark, data_dir, "documents")
    chain = learn_toxicity(docs, table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return scored.select("doc_id", F.length("text").alias("n"), chain.column(F.col("text")).alias("p")).select(
        "doc_id", "p.*", ((F.col("n") > 0) & (F.col("p.toxicity") >= THRESHOLD)).alias("toxic")
    )


def drop_toxic(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """``docs`` without its toxic rows; all columns stay as they are."""
    text = F.coalesce(docs["text"], F.lit(""))
    return docs.filter((F.length(text) == 0) | (chain.column(text)["toxicity"] < THRESHOLD))

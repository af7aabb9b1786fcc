"""Scoring whole texts with a gated recurrent language model.

The model reads a text word by word, in windows, and carries its state from
one window to the next, so that a text of any length gets its full
log-likelihood. Its output is factored: it gives the probability of a class,
then that of the word within the class. The commonest words share classes of
similar frequency, within which the state decides. All other words belong to a
class by their last letter, within which the counts of the whole corpus decide.

The network learns from every text. Each task trains a copy of the weights on its
own texts, and the copies are averaged between rounds.

Counts reach the texts without moving every word: texts are gathered in blocks,
and only the different words of each block are looked up.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.llm.corpus import id_bucket, stored, table
from moodtide.llm.gru import Adam, Gru, softmax
from moodtide.llm.words import WordBatch, sums_between, word_batches

# A fold of the documents that neither the counts nor the model learn from.
FOLDS, HELD_OUT = 5, 1
# Common words with an output of their own, the text's end among them, in classes of so many.
COMMON, CLASS_SIZE = 512, 32
# The last letters that make a class of other words; the remaining ones share one.
ENDINGS = b"adeghlnorstuy.,"
STATE = 16
# Rounds of training. Each takes its own share of the texts, so that every text is read once.
ROUNDS = 4
# Texts trained on side by side.
LANES = 128
WINDOW = 24
# Bytes of text whose words are looked up together.
BLOCK_BYTES = 16_000_000
TEXTS_AT_ONCE = 1024

END = 16 * 7919  # stands for the end of a text among the word keys
_ending = np.full(256, len(ENDINGS), dtype=np.uint64)
_ending[np.frombuffer(ENDINGS, dtype=np.uint8)] = np.arange(len(ENDINGS))


def word_keys(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """A key for each word and, after each text's last word, for its end; and
    where each text's keys start. A key's low four bits tell the word's ending."""
    keys = words.hashes & ~np.uint64(15) | _ending[words.lower[words.ends - 1]]
    return np.insert(keys, words.first[1:], np.uint64(END)).view(np.int64), words.first + np.arange(len(words) + 1)


def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of their block's words, and the words as a last row.

    Numbers go by frequency and their bytes are stored place by place, so that
    they compress well.
    """
    held: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]] = []
    task, size, done = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        at = 0
        for words in word_batches(batch["text"]):
            held.append((batch.slice(at, len(words)).select(["doc_id", "held_out", "learned"]), *word_keys(words)))
            at += len(words)
            size += len(words.data) + 100 * len(words)
            if size >= BLOCK_BYTES:
                yield from _encode(held, task << 32 | done)
                held, size, done = [], 0, done + 1
    if held:
        yield from _encode(held, task << 32 | done)


def _encode(held: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]], block: int) -> Iterator[pa.RecordBatch]:
    words, number = np.unique(np.concatenate([keys for _, keys, _ in held]), return_inverse=True)
    order = np.argsort(-np.bincount(number), kind="stable")
    rank = np.empty(len(order), dtype=np.uint32)
    rank[order] = np.arange(len(order))
    learned = np.concatenate([np.repeat(rows["learned"].to_numpy(zero_copy_only=False), np.diff(first)) for rows, _, first in held])
    counts = np.bincount(number[learned], minlength=len(words))[order]
    schema = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("block", pa.int64()), ("tokens", pa.binary()), ("words", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])
    none = lambda n: [pa.nulls(n, pa.list_(pa.int64()))] * 2
    at = 0
    for rows, keys, first in held:
        tokens = rank[number[at : at + len(keys)]].view(np.uint8).reshape(-1, 4)
        at += len(keys)
        texts = pa.array([tokens[a:b].T.tobytes() for a, b in zip(first, first[1:])], pa.binary())
        blocks = pa.array(np.full(len(rows), block))
        yield pa.RecordBatch.from_arrays([rows["doc_id"].cast(pa.int64()), rows["held_out"], blocks, texts, *none(len(rows))], schema=schema)
    last = [pa.nulls(1, pa.int64()), pa.nulls(1, pa.bool_()), pa.array([block]), pa.nulls(1, pa.binary())]
    yield pa.RecordBatch.from_arrays([*last, pa.array([words[order]], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int64()))], schema=schema)


@dataclass
class LanguageModel:
    """``common``: keys of the common words, the end first. ``rare``: for each
    ending, how many other words and how many different ones were counted."""

    common: np.ndarray
    rare: np.ndarray
    gru: Gru
    classes: np.ndarray
    class_bias: np.ndarray
    members: np.ndarray
    member_bias: np.ndarray

    @classmethod
    def start(cls, common: np.ndarray, counts: np.ndarray, rare: np.ndarray) -> LanguageModel:
        """A model that gives words their frequencies, whatever came before."""
        random = np.random.default_rng(11)
        groups = -(-len(common) // CLASS_SIZE)
        padded = np.full(groups * CLASS_SIZE, 1e-6)
        padded[: len(counts)] = counts + 0.5
        padded = padded.reshape(groups, CLASS_SIZE)
        total = np.concatenate([padded.sum(axis=1), rare[:, 0] + 0.5])
        draw = lambda *shape: random.normal(0, 0.05, shape).astype(np.float32)
        return cls(
            common, rare, Gru.random(len(common) + len(rare), STATE, random),
            draw(STATE, len(total)), np.log(total / total.sum()).astype(np.float32),
            draw(groups, STATE, CLASS_SIZE), np.log(padded / padded.sum(axis=1, keepdims=True)).astype(np.float32),
        )

    def symbols(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key's word, or of its ending's class."""
        order = np.argsort(self.common)
        at = order[np.minimum(np.searchsorted(self.common, keys, sorter=order), len(order) - 1)]
        return np.where(self.common[at] == keys, at, len(self.common) + (keys & 15))

    def _class_of(self, symbols: np.ndarray) -> np.ndarray:
        return np.where(symbols < len(self.common), symbols // CLASS_SIZE, symbols - len(self.common) + len(self.members))

    def _windows(self, symbols: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Windows over texts side by side, longest first: places of the next
        words, the words before them, and which places lie inside their text."""
        sizes = np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = first[:-1][order], sizes[order]
        for a in range(0, int(sizes[0]), WINDOW):
            active = int(np.searchsorted(-sizes, -a))
            step = a + np.arange(min(WINDOW, int(sizes[0]) - a))[:, None]
            inside = step < sizes[:active]
            places = starts[:active] + np.minimum(step, sizes[:active] - 1)
            yield places, np.where(step > 0, symbols[np.maximum(places - 1, 0)], 0), inside

    def log_probabilities(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The natural logarithm of each symbol's probability after those before it."""
        out = np.zeros(len(symbols))
        texts = np.argsort(np.diff(first), kind="stable")
        for a in range(0, len(texts), TEXTS_AT_ONCE):
            chosen = texts[a : a + TEXTS_AT_ONCE]
            sizes = np.diff(first)[chosen]
            own = np.concatenate([[0], np.cumsum(sizes)])
            places = np.repeat(first[chosen] - own[:-1], sizes) + np.arange(own[-1])
            part, h = symbols[places], np.zeros((len(chosen), STATE), dtype=np.float32)
            scores = np.zeros(len(part))
            for at, before, inside in self._windows(part, own):
                states = self.gru.run(before, h[: before.shape[1]])
                h = states[-1]
                scores[at[inside]] = self._output(states[inside], part[at[inside]])
            out[places] = scores
        return out

    def _output(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        groups = self._class_of(targets)
        z = states @ self.classes + self.class_bias
        out = z[np.arange(len(z)), groups] - np.log(np.exp(z).sum(axis=1))
        for k, rows in _grouped(groups, len(self.members)):
            z = states[rows] @ self.members[k] + self.member_bias[k]
            out[rows] += z[np.arange(len(z)), targets[rows] % CLASS_SIZE] - np.log(np.exp(z).sum(axis=1))
        return out

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.gru.parameters, self.classes, self.class_bias, self.members, self.member_bias]

    def set_weights(self, weights: np.ndarray) -> None:
        """Replace all parameters by ``weights``, which has them one after another."""
        at = 0
        for p in self.parameters:
            p[...] = weights[at : at + p.size].reshape(p.shape)
            at += p.size

    def train(self, symbols: np.ndarray, first: np.ndarray, adam: Adam, rate: float, random: np.random.Generator) -> None:
        """One pass over whole texts: backpropagation within each window, with the
        state carried over to the text's next one."""
        starts, sizes, fresh = _lanes(first, random)
        h = np.zeros((starts.shape[1], STATE), dtype=np.float32)
        step = np.arange(WINDOW)[:, None]
        for start, size, new in zip(starts, sizes, fresh):
            h[new] = 0
            used = np.flatnonzero(size)
            inside = step < size[used]
            places = start[used] + np.minimum(step, size[used] - 1)
            before = np.where((step == 0) & new[used], 0, symbols[np.maximum(places - 1, 0)])
            kept: list = []
            states = self.gru.run(before, h[used], kept)
            h[used] = states[-1]
            d, gradients = self._output_gradients(states[inside], symbols[places[inside]])
            d_states = np.zeros_like(states)
            d_states[inside] = d
            adam.rate = rate * size.sum() / (WINDOW * LANES)  # a few words move the weights little
            adam.update([*self.gru.gradients(before, kept, d_states), *gradients])

    def _output_gradients(self, states: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        n, groups = len(targets), self._class_of(targets)
        d = softmax(states @ self.classes + self.class_bias)
        d[np.arange(n), groups] -= 1
        d /= n
        d_states = d @ self.classes.T
        d_members, d_bias = np.zeros_like(self.members), np.zeros_like(self.member_bias)
        for k, rows in _grouped(groups, len(self.members)):
            e = softmax(states[rows] @ self.members[k] + self.member_bias[k])
            e[np.arange(len(e)), targets[rows] % CLASS_SIZE] -= 1
            e /= n
            d_states[rows] += e @ self.members[k].T
            d_members[k], d_bias[k] = states[rows].T @ e, e.sum(axis=0)
        return d_states, [states.T @ d, d.sum(axis=0), d_members, d_bias]

    def score(self, tokens: np.ndarray, first: np.ndarray, symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The log10 probability of each text. ``tokens`` are places in
        ``symbols`` and ``counts``, which describe the block's words."""
        words, different = self.rare.T
        kind = np.maximum(symbols - len(self.common), 0)
        within = np.log((counts + 0.5) / (words[kind] + 0.5 * (different[kind] + 1)))
        within[symbols < len(self.common)] = 0
        total = self.log_probabilities(symbols[tokens], first) + within[tokens]
        return sums_between(total, first) / np.log(10)


def _lanes(first: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts one after another in lanes of similar length. For each window and
    lane: its first place, its number of words and whether a text starts there."""
    windows = -(-np.diff(first) // WINDOW)
    lane, begin = np.zeros(len(windows), dtype=np.int64), np.zeros(len(windows), dtype=np.int64)
    ends = [(0, k) for k in range(min(LANES, len(windows)))]
    for i in random.permutation(len(windows)):
        begin[i], lane[i] = ends[0]
        heapq.heapreplace(ends, (int(begin[i] + windows[i]), int(lane[i])))
    text = np.repeat(np.arange(len(windows)), windows)
    k = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = np.zeros((max(ends)[0], len(ends)), dtype=np.int64)
    sizes, fresh = np.zeros_like(starts), np.zeros(starts.shape, dtype=bool)
    at = begin[text] + k, lane[text]
    starts[at] = first[text] + k * WINDOW
    sizes[at] = np.minimum(first[text + 1] - starts[at], WINDOW)
    fresh[at] = k == 0
    return starts, sizes, fresh


def _grouped(groups: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of each group below ``n`` that occurs."""
    order = np.argsort(groups.astype(np.int16), kind="stable")
    bounds = np.searchsorted(groups[order], np.arange(n + 1))
    return ((k, order[a:b]) for k, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a)


def train_texts(model: LanguageModel, rate: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weights after training on all texts of ``batches``, and the number of
    words and ends that they have learned from."""
    adam, random = Adam(model.parameters, rate), np.random.default_rng(13)
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = total = 0

    def train() -> int:
        sizes = np.concatenate([np.diff(first) for _, first in held])
        symbols = np.concatenate([symbols for symbols, _ in held])
        model.train(symbols, np.concatenate([[0], np.cumsum(sizes)]), adam, rate, random)
        return len(symbols)

    for batch in batches:
        for words in word_batches(batch["text"]):
            keys, first = word_keys(words)
            held.append((model.symbols(keys), first))
            size += len(words.data) + 100 * len(words)
            if size >= BLOCK_BYTES:
                total += train()
                held, size = [], 0
    if size:
        total += train()
    if total:
        weights = np.concatenate([p.ravel() for p in model.parameters])
        yield pa.RecordBatch.from_arrays([pa.array([total]), pa.array([weights], pa.list_(pa.float32()))], names=["words", "weights"])


def learn_model(docs: DataFrame, counts: DataFrame) -> LanguageModel:
    """Fit on all texts of ``docs`` and on ``counts`` (``word, n``) of the whole corpus."""
    end = counts.filter(F.col("word") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = counts.filter(F.col("word") != END).orderBy(F.desc("n"), "word").limit(COMMON - 1).collect()
    keys = np.array([END, *(r["word"] for r in common)], dtype=np.int64)
    n = np.array([end, *(r["n"] for r in common)], dtype=np.float64)
    rare = np.zeros((len(ENDINGS) + 1, 2))
    for r in counts.groupBy(F.col("word").bitwiseAND(F.lit(15)).alias("e")).agg(F.sum("n").alias("n"), F.count("*").alias("k")).collect():
        rare[r["e"]] = r["n"], r["k"]
    np.subtract.at(rare, keys[n > 0] & 15, np.column_stack([n, np.ones(len(n))])[n > 0])
    model = LanguageModel.start(keys, n, rare)
    for k in range(ROUNDS):
        own = docs.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)) == k).select("text")
        trained = own.mapInArrow(partial(train_texts, model, 0.01 / (1 + k)), "words bigint, weights array<float>")
        weights = trained.select("words", F.posexplode("weights").alias("place", "weight"))
        mean = F.sum(F.col("weight").cast("double") * F.col("words")) / F.sum("words")
        found = weights.groupBy("place").agg(mean.alias("weight")).orderBy("place").collect()
        if found:
            model.set_weights(np.array([r["weight"] for r in found], dtype=np.float32))
    return model


def score_texts(docs: DataFrame, held_out) -> DataFrame:
    """Base and model scores for every row of ``docs``, learned from the rest of
    the rows where ``held_out`` is true.

    Null texts count as empty; an empty text consists of its end alone. Rows
    for which ``held_out`` is null are not learned from.
    """
    flags = [F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(~held_out, F.lit(False)).alias("learned")]
    rows = docs.select("doc_id", "text", *flags)
    schema = "doc_id bigint, held_out boolean, block bigint, tokens binary, words array<bigint>, counts array<bigint>"
    encoded = stored(rows.mapInArrow(encode_blocks, schema), "lm-texts")
    entries = encoded.filter("words is not null").select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w"))
    entries = entries.select("block", "place", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    counts = stored(entries.filter("n > 0").groupBy("word").agg(F.sum("n").alias("n")), "lm-counts")
    model = learn_model(rows.filter("learned"), counts)
    total, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = docs.sparkSession.createDataFrame([(int(k), i) for i, k in enumerate(model.common)], "word bigint, symbol int")
    symbol = F.coalesce("symbol", (F.col("word").bitwiseAND(F.lit(15)) + len(model.common)).cast("int"))
    found = (
        entries.drop("n")
        .join(counts, "word", "left")
        .join(F.broadcast(common), "word", "left")  # COMMON rows at most
        .select("block", "place", symbol.alias("symbol"), F.coalesce("n", F.lit(0)).alias("n"))
    )

    def score(texts: pa.Table, words: pa.Table) -> pa.Table:
        place = words["place"].to_numpy()
        symbols, n = np.zeros(len(place), dtype=np.int64), np.zeros(len(place))
        symbols[place], n[place] = words["symbol"].to_numpy(), words["n"].to_numpy()
        parts = [np.frombuffer(t.as_py(), dtype=np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0] for t in texts["tokens"]]
        first = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        tokens = np.concatenate(parts)
        base = np.log10((n + 0.5) / (total + 0.5 * (different + 1)))
        return pa.table({
            "doc_id": texts["doc_id"],
            "held_out": texts["held_out"],
            "n_tokens": np.diff(first),
            "n_known": sums_between(n[tokens] > 0, first),
            "train_tokens": np.full(len(parts), total, dtype=np.int64),
            "base_score": sums_between(base[tokens], first),
            "score": model.score(tokens, first, symbols, n),
        })

    out = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    texts = encoded.filter("words is null").select("doc_id", "held_out", F.col("block").alias("own"), "tokens")
    return texts.groupBy("own").cogroup(found.groupBy("block")).applyInArrow(score, out)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likelihood of every document under the language model."""
    return score_texts(table(spark, data_dir, "documents"), id_bucket(FOLDS) == HELD_OUT)

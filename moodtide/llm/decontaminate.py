"""Finding benchmark items inside documents, small edits included.

An item may differ from its copy in a document by a budget of k character
edits. Cut into k + 1 pieces, at least one piece of such a copy is unchanged,
so exact piece hits (one pass of a multi-pattern search over the text) find
every candidate. Myers' bit-parallel algorithm then measures the distance.
"""

from __future__ import annotations

import math
import re
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.llm.corpus import table

SEPARATORS = re.compile(r"[\W_]+")
# Edits allowed per character of an item. One that is too short for an edit must
# occur as whole words.
ERROR_RATE = 0.05
# Characters of benchmark text searched for in one pass.
BLOCK_CHARS = 8_000_000

MATCHES = "array<struct<item_id: bigint, distance: int>>"


def normalise(text: str | None) -> str:
    """Lower case, with one space between runs of letters and digits."""
    return SEPARATORS.sub(" ", text.lower()).strip() if text else ""


def best_distance(pattern: str, text: str) -> int:
    """Least edit distance between ``pattern`` and any substring of ``text``."""
    size = len(pattern)
    if not size:
        return 0
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, last = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score, best = full, 0, size, size
    for c in text:
        eq = masks.get(c, 0)
        x = eq | minus
        d = ((((x & plus) + plus) ^ plus) | x) & full
        up = minus | (full & ~(d | plus))
        down = plus & d
        if up & last:
            score += 1
        elif down & last:
            score -= 1
        up = up << 1 & full
        plus = (down << 1 | ~(d | up)) & full
        minus = d & up
        if score < best:
            best = score
    return best


class ItemSearch:
    """Searches texts for a set of items ``(item_id, text)``."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float = ERROR_RATE):
        cleaned = [(i, normalise(t)) for i, t in items]
        self.items = [(i, t, math.floor(len(t) * error_rate)) for i, t in cleaned if t]

    def __getstate__(self):
        return {"items": self.items}

    def without_short_items(self) -> ItemSearch:
        """The same search for those items alone that are long enough for an edit."""
        found = ItemSearch([])
        found.items = [item for item in self.items if item[2]]
        return found

    @cached_property
    def pieces(self) -> ahocorasick.Automaton:
        found: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * p // (budget + 1) for p in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                found.setdefault(text[a:b], []).append((k, b))
        automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            automaton.add_word(piece, places)
        if found:
            automaton.make_automaton()
        return automaton

    def search(self, text: str | None) -> list[dict]:
        """Items in the text with their least distance, by item id."""
        text = normalise(text)
        if not text or not self.items:
            return []
        windows: dict[int, list[list[int]]] = {}
        best: dict[int, int] = {}
        for end, places in self.pieces.iter(text):
            for k, offset in places:
                item_id, item, budget = self.items[k]
                if not budget:
                    before, after = end - len(item), end + 1
                    if (before < 0 or text[before] == " ") and (after == len(text) or text[after] == " "):
                        best[item_id] = 0
                    continue
                start = max(0, end + 1 - offset - budget)
                stop = end + 1 - offset + len(item) + budget
                own = windows.setdefault(k, [])
                # Hits come in order of their ends, so only the last windows can overlap.
                while own and start <= own[-1][1]:
                    a, b = own.pop()
                    start, stop = min(a, start), max(b, stop)
                own.append([start, stop])
        for k, own in windows.items():
            item_id, item, budget = self.items[k]
            distance = min(0 if item in text[a:b] else best_distance(item, text[a:b]) for a, b in own)
            if distance <= budget:
                best[item_id] = min(distance, best.get(item_id, distance))
        return [{"item_id": i, "distance": d} for i, d in sorted(best.items())]

    def column(self, text: Column) -> Column:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))

        @F.arrow_udf(MATCHES)
        def find(batch: pa.Array) -> pa.Array:
            return pa.array([self.search(t.as_py()) for t in batch], type=kind)

        return find(text)


def item_searches(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> list[ItemSearch]:
    """The benchmark as searches of bounded size, one pass over the corpus each."""
    items = benchmark.select("item_id", "text").dropna().distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(chars / block_chars)
    return [
        ItemSearch([tuple(r) for r in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()])
        for b in range(blocks)
    ]


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its distance.

    Documents without one, null and empty texts give no row. A repeated
    document row repeats its rows.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = spark.createDataFrame([], "doc_id bigint, item_id bigint, distance int")
    for search in item_searches(table(spark, data_dir, "benchmark")):
        hits = docs.select("doc_id", F.explode(search.column(F.col("text"))).alias("hit"))
        found = found.unionByName(hits.select("doc_id", "hit.*"))
    return found


def drop_contaminated(docs: DataFrame, searches: list[ItemSearch]) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item.

    Items too short for an edit, such as a single word, occur in clean documents
    too, and drop none. Null and empty texts stay; repeated rows share their fate.
    """
    for search in searches:
        docs = docs.filter(F.size(search.without_short_items().column(docs["text"])) == 0)
    return docs

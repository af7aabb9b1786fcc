"""Words of many texts at once, as numpy arrays.

Texts stay in the one UTF-8 buffer in which Arrow holds them. Words are runs of
bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Equal words are told by equal 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Bytes of A-Z, a-z and of all signs outside ASCII.
LETTERS = (np.arange(256) >= 128) | np.isin(np.arange(256) & 0xDF, np.arange(65, 91))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Bytes of text worked on at once; a longer text is a piece of its own.
PIECE_BYTES = 2_000_000
# Values hashed in one pass, so that their products stay in the processor's cache.
HASHED_AT_ONCE = 100_000

_BYTE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_powers_of = [_powers(_BASE, 1), _powers(pow(_BASE, -1, 1 << 64), 1)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit number over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for ordered spans that do not overlap."""
    out = np.zeros(len(starts), dtype=np.uint64)
    a = 0
    while a < len(starts):
        low = int(starts[a])
        b = max(a + 1, int(np.searchsorted(ends, low + HASHED_AT_ONCE, "right")))
        size = int(ends[b - 1]) - low
        if size > len(_powers_of[0]):
            _powers_of[:] = [_powers(_BASE, 2 * size), _powers(pow(_BASE, -1, 1 << 64), 2 * size)]
        part = values[low : low + size]
        if part.dtype == np.uint8:
            part = _BYTE[part]
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(part * _powers_of[0][:size], out=sums[1:])
        at = starts[a:b] - low
        out[a:b] = (sums[ends[a:b] - low] - sums[at]) * _powers_of[1][np.minimum(at, size - 1)] if size else 0
        a = b
    return mix(out + (ends - starts).astype(np.uint64))


@dataclass
class WordBatch:
    """The words of consecutive texts: ``data[starts[i]:ends[i]]``.

    ``bounds`` has the place of each text's first byte in ``data`` and the end
    of the last one, ``first`` likewise the number of each text's first word.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def lower(self) -> np.ndarray:
        """``data`` with A-Z as a-z."""
        return LOWER[self.data]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A hash of each word, A-Z counting as a-z."""
        return span_hashes(self.lower, self.starts, self.ends)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.first))


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` from each bound to the next one."""
    total = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def word_batches(texts: pa.Array, kinds: np.ndarray = ~SPACE) -> Iterator[WordBatch]:
    """The texts in order, in pieces of bounded size. Null counts as empty.

    ``kinds`` tells for each byte whether words consist of it.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + PIECE_BYTES, "right")) - 1)
        yield split_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], kinds)
        a = b


def split_words(data: np.ndarray, bounds: np.ndarray, kinds: np.ndarray) -> WordBatch:
    """The words of the texts that lie in ``data`` between consecutive ``bounds``."""
    inside = kinds[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    begins[cuts] = inside[cuts]
    stops[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return WordBatch(data, bounds, starts, ends, np.searchsorted(starts, bounds))

"""Byte-pair encoding by a deterministic automaton over tokens.

The automaton reads tokens and accepts exactly the sequences that byte-pair
merging produces. Its state is the last token read. It starts with an arc for
every pair of base symbols; then each merge ``(u, v)`` in turn applies a gadget:

* state ``u`` loses its arc ``v``, since the pair is now always merged;
* every state with an arc ``u`` that could be followed by ``v`` gains an arc ``uv``;
* the new state ``uv`` takes over the arcs that state ``v`` has at this moment.

An arc therefore has a lifetime, and whether it is there at the end follows
from the arcs it was copied from. Arcs are worked out by these rules when
first needed and kept in the transition table, because the complete table has
billions of entries of which texts use few.

A word's encoding is the only path whose labels spell the word. Decoding
emits the labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache, cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from moodtide.llm.corpus import table

ALWAYS = 1 << 60
NEVER = -1
# Marks the end of a word; it never stands alone but belongs to the last byte.
END = "Ā"
# Distinct words whose encoding one Python worker remembers, and arcs likewise.
CACHED_WORDS = 400_000
CACHED_ARCS = 400_000
# Words of up to this many bytes are encoded many at a time.
SHORT_WORD = 40
# The letters below U+0250. Python's own, much faster pattern module splits texts
# of these, ASCII signs and plain digits in the same way as Unicode classes do.
LATIN = "".join(c for c in map(chr, range(0x250)) if c.isalpha())
# Characters of text whose words are held at once.
CHARS_AT_ONCE = 400_000


def byte_letters() -> dict[str, str]:
    """The vocabulary's printable stand-in for each byte, mapped back to the byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {chr(b): chr(b) for b in plain} | {chr(256 + i): chr(b) for i, b in enumerate(others)}


class MergeAutomaton:
    """The automaton of a merge list over symbols given as strings."""

    def __init__(self, base: dict[str, int], merges: list[tuple[str, str]], ids: dict[str, int]):
        """``base``: ids of the first symbols. ``merges``: pairs, first one first.
        ``ids``: ids of all symbols, merged ones included."""
        self.ids = ids
        self.parts: dict[int, tuple[int, int]] = {}
        self.born = dict.fromkeys(base.values(), 0)
        self.merged_at: dict[tuple[int, int], int] = {}
        for step, (left, right) in enumerate(merges, 1):
            pair, new = (ids[left], ids[right]), ids[left + right]
            self.parts[new], self.born[new], self.merged_at[pair] = pair, step, step
        self.longest = max(map(len, ids), default=1)
        # Keys are pairs of a state and a token in one number, which takes a third of a tuple's room.
        self.arcs: dict[int, int] = {}
        self._table = np.full(1 << 20, -1, dtype=np.int64)
        # Every beginning of a symbol by its hash, with the symbol's id or -1.
        starts = dict.fromkeys(prefix for s in ids for prefix in self._beginnings(s))
        size = max(map(len, starts), default=1)
        codes = np.zeros((len(starts), size), dtype=np.uint64)
        for i, s in enumerate(starts):
            codes[i, : len(s)] = s
        hashes = np.zeros(len(starts), dtype=np.uint64)
        lengths = np.array([len(s) for s in starts])
        for k in range(size):
            hashes = np.where(lengths > k, self._extend(hashes, codes[:, k]), hashes)
        order = np.argsort(hashes)
        spelled = {self._symbols(s): i for s, i in ids.items()}
        self._hashes = hashes[order]
        self._tokens = np.array([spelled.get(s, -1) for s in starts], dtype=np.int64)[order]
        self._lengths = np.zeros(max(ids.values(), default=0) + 1, dtype=np.int64)
        for s, i in spelled.items():
            self._lengths[i] = len(s)

    @staticmethod
    def _symbols(text: str) -> tuple[int, ...]:
        """One number per byte, 256 more for the last byte of a word."""
        codes = [ord(c) + 1 for c in text.removesuffix(END)]
        if text.endswith(END):
            codes[-1] += 256
        return tuple(codes)

    @classmethod
    def _beginnings(cls, text: str) -> list[tuple[int, ...]]:
        codes = cls._symbols(text)
        return [codes[:n] for n in range(1, len(codes) + 1)]

    @staticmethod
    def _extend(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return (hashes + codes) * np.uint64(0x9E3779B97F4A7C15) ^ (hashes >> np.uint64(29))

    def _follows(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Whether each state has an arc for its token, by a table of known
        arcs that keeps the newest one of each slot."""
        keys = states << 21 | tokens << 1
        slots = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)
        known = self._table[slots]
        new = known & ~1 != keys
        if new.any():
            fresh = np.unique(keys[new])
            found = np.array([self.arc_end(k >> 21, k >> 1 & 0xFFFFF) == ALWAYS for k in fresh.tolist()])
            known[new] = (fresh | found)[np.searchsorted(fresh, keys[new])]
            self._table[slots[new]] = known[new]
            if len(self.arcs) > CACHED_ARCS:
                self.arcs.clear()
        return known & 1 == 1

    def encode_short(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of each word's tokens, for all words together.

        Every beginning of a word has one path too. Going through the places
        of the words from left to right, ``last`` gets the final token of the
        path to each place: the one that has an arc from where it starts.
        """
        sizes = np.array([len(w) for w in words])
        width = int(sizes.max())
        codes = np.zeros((len(words), width), dtype=np.uint64)
        inside = np.arange(width) < sizes[:, None]
        codes[inside] = np.frombuffer(b"".join(words), dtype=np.uint8)
        codes += inside
        codes[np.arange(len(words)), sizes - 1] += np.uint64(256)
        last = np.full((width + 1, len(words)), -1, dtype=np.int64)
        for start in range(width):
            rows = np.flatnonzero(sizes > start)
            hashes = np.zeros(len(rows), dtype=np.uint64)
            for end in range(start + 1, min(width, start + self.longest) + 1):
                hashes = self._extend(hashes, codes[rows, end - 1])
                at = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
                goes_on = self._hashes[at] == hashes
                rows, hashes, tokens = rows[goes_on], hashes[goes_on], self._tokens[at[goes_on]]
                fits = (tokens >= 0) & (last[end, rows] < 0)
                r, t = rows[fits], tokens[fits]
                if start and len(r):
                    ok = self._follows(last[start, r], t)
                    r, t = r[ok], t[ok]
                last[end, r] = t
                going = sizes[rows] > end
                rows, hashes = rows[going], hashes[going]
                if not len(rows):
                    break
        path = np.zeros((len(words), width), dtype="<u4")
        place, column = sizes.copy(), np.full(len(words), width)
        rows = np.arange(len(words))
        while len(rows):
            tokens = last[place[rows], rows]
            column[rows] -= 1
            path[rows, column[rows]] = tokens
            place[rows] -= self._lengths[tokens]
            rows = rows[place[rows] > 0]
        return [p[c:] for p, c in zip(path, column.tolist())]

    def arc_end(self, state: int, token: int) -> int:
        """The step at which ``state`` loses its arc ``token``: ALWAYS if it
        keeps it, NEVER if it had none."""
        key = state << 20 | token
        end = self.arcs.get(key)
        if end is None:
            s, t = self.born[state], self.born[token]
            if state == token and s:
                there = self.arc_end(self.parts[state][1], self.parts[state][0]) >= s
            elif s > t:
                there = self.arc_end(self.parts[state][1], token) >= s
            elif t > s:
                there = self.arc_end(state, self.parts[token][0]) > t
            else:
                there = True
            end = self.merged_at.get((state, token), ALWAYS) if there else NEVER
            self.arcs[key] = end
        return end

    def encode(self, word: str) -> list[int]:
        """Ids of the tokens on the word's path. Longer tokens are tried first;
        a position from which the end was not reached is not entered again."""
        n = len(word)
        path: list[int] = []
        stops = [0]
        dead: set[tuple[int, int]] = set()
        longest = self.longest
        size = min(longest, n)
        while stops[-1] < n:
            at = stops[-1]
            while size:
                token = self.ids.get(word[at : at + size])
                if (
                    token is not None
                    and (token, at + size) not in dead
                    and (not path or self.arc_end(path[-1], token) == ALWAYS)
                ):
                    path.append(token)
                    stops.append(at + size)
                    size = min(longest, n - at - size)
                    break
                size -= 1
            else:
                if not path:
                    raise ValueError(f"no tokens spell {word!r}")
                dead.add((path.pop(), stops.pop()))
                size = at - stops[-1]
        return path


@lru_cache(maxsize=1)
def shared_encoder(kind: type, spec: str):
    """The one encoder of a Python worker. Its tasks follow one another, so each goes
    on with the words that earlier ones learned, and none keeps a second copy."""
    return kind(spec)


@cache
def newer_signs() -> tuple[np.ndarray, regex.Pattern]:
    """For each character, whether Unicode's versions differ on it, and a pattern for the
    words of texts that hold such characters. The tokenizers library takes letters that
    are newer than its own tables for other signs; Python's lower-casing lacks newer ones too."""
    signs = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    letters = "".join(regex.findall(r"[\p{L}\p{N}]+", signs))
    split = pre_tokenizers.Split(Regex(r"[\p{L}\p{N}]+"), "removed")
    unknown = np.array([ord(c) for piece, _ in split.pre_tokenize_str(letters) for c in piece], dtype=np.int64)
    newer = np.fromiter((unicodedata.category(c) == "Cn" for c in signs), dtype=bool, count=len(signs))
    newer[unknown] = True
    runs = np.split(unknown, np.flatnonzero(np.diff(unknown) > 1) + 1) if len(unknown) else []
    other = "[" + "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs) + "]" if runs else r"[^\s\S]"
    words = rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d|[\p{{L}}--{other}]+|[\p{{N}}--{other}]|(?:[^\s\p{{L}}\p{{N}}]|{other})+"
    return newer, regex.compile(words)


class WordCodec:
    """Texts to ids and back, for a vocabulary file whose words end in a mark.

    Follows the file's own steps: special tokens are taken out first, the rest
    is composed (NFC) and lower-cased, then split into contractions, runs of
    letters, single digits and runs of other signs; white space is dropped.
    """

    WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    LATIN_WORDS = re.compile(rf"[{LATIN}]+|'s|'t|'re|'ve|'m|'ll|'d|[0-9]|[^\s{LATIN}0-9]+")
    NOT_LATIN = re.compile("[\x1c-\x1f²³¹¼-¾\u0250-\U0010ffff]")
    NORMALISER = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])

    def __init__(self, spec: str):
        """``spec``: the vocabulary file's JSON text."""
        self.spec = spec

    def __reduce__(self):
        return shared_encoder, (type(self), self.spec)

    @property
    def _file(self) -> dict:
        return json.loads(self.spec)

    @cached_property
    def specials(self) -> dict[str, int]:
        return {t["content"]: t["id"] for t in self._file["added_tokens"]}

    @cached_property
    def labels(self) -> np.ndarray:
        """The label of each id, as the vocabulary writes it."""
        known = self._file["model"]["vocab"] | self.specials
        out = np.full(max(known.values()) + 1, "", dtype=object)
        for label, i in known.items():
            out[i] = label
        return out

    @cached_property
    def automaton(self) -> MergeAutomaton:
        model = self._file["model"]
        mark, letters = model["end_of_word_suffix"], byte_letters()

        def symbol(label: str) -> str:
            body = label.removesuffix(mark)
            return "".join(letters[c] for c in body) + (END if body != label else "")

        ids = {symbol(t): i for t, i in model["vocab"].items() if t not in self.specials}
        base = {s: i for s, i in ids.items() if len(s.removesuffix(END)) == 1}
        return MergeAutomaton(base, [(symbol(a), symbol(b)) for a, b in model["merges"]], ids)

    @cached_property
    def _known(self) -> dict[str, bytes]:
        return {}

    def _learn(self, words: set[str]) -> None:
        """Encode the words that are not yet known."""
        if not self._known or len(self._known) + len(words) > CACHED_WORDS:
            self._known.clear()
            self._known.update((s, np.array([i], dtype="<u4").tobytes()) for s, i in self.specials.items())
        words = [w for w in words if w not in self._known]
        spelled = [w.encode() for w in words]
        short = [i for i, b in enumerate(spelled) if len(b) <= SHORT_WORD]
        short.sort(key=lambda i: len(spelled[i]))
        for k in range(0, len(short), 20_000):
            block = short[k : k + 20_000]
            for i, ids in zip(block, self.automaton.encode_short([spelled[i] for i in block])):
                self._known[words[i]] = ids.tobytes()
        for word, b in zip(words, spelled):
            if len(b) > SHORT_WORD:
                path = self.automaton.encode(b.decode("latin-1") + END)
                self._known[word] = np.array(path, dtype="<u4").tobytes()

    def split(self, text: str | None) -> list[str]:
        """The words and special tokens of a text. Null counts as empty."""
        out = []
        for part in self._splitter.split(text or ""):
            if part in self.specials:
                out.append(part)
            else:
                # Each capital sigma becomes a plain small one, whatever follows it.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                pattern = self.LATIN_WORDS
                if self.NOT_LATIN.search(plain):
                    pattern, (newer, newer_words) = self.WORDS, newer_signs()
                    if newer[np.frombuffer(plain.encode("utf-32-le"), dtype="<u4")].any():
                        pattern, plain = newer_words, self.NORMALISER.normalize_str(part)
                out.extend(pattern.findall(plain))
        return out

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Token ids (unsigned 32-bit, little-endian) of each text."""
        held, chars = [], 0
        for text in texts:
            held.append(self.split(text))
            chars += len(text or "")
            if chars >= CHARS_AT_ONCE:
                yield from self._encode_held(held)
                held, chars = [], 0
        yield from self._encode_held(held)

    def _encode_held(self, held: list[list[str]]) -> Iterator[np.ndarray]:
        self._learn(set().union(*held))
        for words in held:
            yield np.frombuffer(b"".join(map(self._known.__getitem__, words)), dtype="<u4")

    @cached_property
    def _splitter(self):
        return regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")" if self.specials else r"(?!)")

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' labels with a space between them."""
        return " ".join(self.labels[ids].tolist())


def load_codec(path: str) -> WordCodec:
    """Read a vocabulary file on Spark's driver and keep its text for the tasks."""
    with open(path, encoding="utf-8") as f:
        return WordCodec(f.read())


def token_digests(codec: WordCodec, text: Column) -> Column:
    """A struct with the number of tokens and SHA-256 of ids and decoded text."""

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digest(batch: pa.Array) -> pa.Array:
        rows = []
        for ids in codec.encode_all(t.as_py() for t in batch):
            rows.append((
                len(ids),
                hashlib.sha256(ids.tobytes()).hexdigest(),
                hashlib.sha256(codec.decode(ids).encode()).hexdigest(),
            ))
        n, a, b = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(a, pa.string()), pa.array(b, pa.string())],
            names=["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return digest(text)


def token_ids(codec: WordCodec, text: Column) -> Column:
    """The text's token ids as an array column."""

    @F.arrow_udf("array<int>")
    def encode(batch: pa.Array) -> pa.Array:
        rows = [ids.view("<i4") for ids in codec.encode_all(t.as_py() for t in batch)]
        offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([*rows, np.zeros(0, "<i4")]))

    return encode(text)


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's tokens and of the text that they decode to.

    ``tokenizer_dir`` holds the vocabulary ``word_bpe_49k.json`` and defaults to
    the environment's TOKENIZER_DIR. Null texts count as empty.
    """
    codec = load_codec(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = table(spark, data_dir, "documents")
    return docs.select("doc_id", token_digests(codec, F.col("text")).alias("t")).select("doc_id", "t.*")

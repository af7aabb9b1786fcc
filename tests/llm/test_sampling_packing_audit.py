"""Drawing, packing and auditing documents, on small rows made up for these tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from moodtide.llm.filter_audit import FILTER_AUDIT_SQL, audit_filters
from moodtide.llm.packing import BlankSplitEncoder, PackingPlan, Remembered, pack_documents
from moodtide.llm.target_sampling import WORD_BYTES, draw_like_target, feature_buckets
from moodtide.llm.term_matrix import dictionary, document_term_matrix, row_totals
from moodtide.llm.words import word_batches

LONG = "Vier fünf six 7 " * 4000
TEXTS = [None, "", " \n\t", "a", "A a\na  a\r", "é x y\x1cz", "#* $%&|<>", "ONE TWO", "ONE TWO", LONG, LONG, "x" * 9000]
TEXTS += [" ".join(f"w{i * j % 97}" for j in range(i)) for i in range(15, 140, 5)]
DOCS = "doc_id long, text string, lang string, source string, score double, part string, length int, word_ids int"


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with null ids, a repeated row and columns whose names clash with results."""
    rows = [(i, t, ["de", "en", None][i % 3], "s", 0.5, "p", 3, 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[7], (None, "ONE TWO", "de", *rows[0][3:])], DOCS)


def test_drawn_documents_equal_a_plain_count(spark, docs):
    target = ["w1 w2 w3 and fünf", None, "six 7"]
    size = 10_000

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return [crc32(w.encode()) % size for w in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    rows = [(r.doc_id, features(r.text)) for r in docs.collect()]
    s, t = Counter(b for _, f in rows for b in f), Counter(b for text in target for b in features(text))
    n_s, n_t = s.total() + size, t.total() + size
    gain = [math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in range(size)]
    want = []
    for doc_id, found in rows:
        weight = sum(gain[b] for b in found) // max(len(found), 1)
        even = (int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        score = None if doc_id is None else weight + math.floor(-1000 * math.log(-math.log(even)))
        want.append([doc_id, len(found), weight, score, None])
    able = sorted((r for r in want if r[3] is not None and r[1] >= 39), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: len(able) // 4], 1):
        row[4] = rank
    got = draw_like_target(docs, spark.createDataFrame([(x,) for x in target], "text string"))
    assert sorted(map(str, map(list, got.collect()))) == sorted(map(str, want))
    assert draw_like_target(docs.limit(0), docs.limit(0)).count() == 0


def test_words_of_all_texts_are_hashed_together():
    texts = ["one Two", None, "x" * 64 + " " + "y" * 65 + "-" + "é" * 200, "7"]
    found = [feature_buckets(words, 10_000) for words in word_batches(pa.array(texts), WORD_BYTES)]
    words = ["one", "two", "x" * 64, "y" * 65, "é" * 200, "7"]
    pairs = [f"{words[i - 1]} {words[i]}" for i in (1, 3, 4)]
    assert [[x.tolist() for x in f] for f in found] == [
        [[crc32(x.encode()) % 10_000 for x in words], [crc32(x.encode()) % 10_000 for x in pairs], [1, 3, 4]]
    ]


@pytest.fixture(scope="module")
def vocabulary():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        return BlankSplitEncoder(f.read()), Tokenizer.from_file(path)


def test_encoder_equals_the_library(vocabulary):
    encoder, tokenizer = vocabulary
    signs = [*map(chr, range(0x250)), *"ΣςİǅÉé́​　 中文٣½�\U0001f600\U0001e030", " ", "'s", "<|endoftext|>"]
    pick = random.Random(3)
    for _ in range(5000):
        text = "".join(pick.choices(signs, k=pick.randrange(15)))
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_results_in_use_are_not_worked_out_again():
    asked = []
    known = Remembered(lambda key: asked.append(key) or key.encode(), most=3)
    for i in range(20):
        assert (known["often"], known[f"once {i}"]) == (b"often", f"once {i}".encode())
    assert asked == ["often", *(f"once {i}" for i in range(20))]
    assert len(known) <= 3 and len(known.older) <= 3


def test_packed_pieces_are_whole_and_gapless(docs, vocabulary):
    encoder, tokenizer = vocabulary
    want = []
    for row in docs.collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        parts = [ids[a : a + 4096] for a in range(0, len(ids), 4096)]
        want += [(row.doc_id, k, 4096 * k, len(p), crc32(p.tobytes())) for k, p in enumerate(parts)]
    got = pack_documents(docs, encoder).collect()
    assert sorted(map(str, (tuple(r)[:5] for r in got))) == sorted(map(str, want))
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [a for a, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert len(sequences) == -(-sum(r.length for r in got) // 4096)
    assert pack_documents(docs.limit(0), encoder).count() == 0


def test_plan_fills_gaps_exactly_where_it_can():
    assert PackingPlan({60: 5, 40: 5}, 100).sequences == 5
    assert PackingPlan({50: 4, 30: 4, 20: 4}, 100).sequences == 4
    assert PackingPlan({40: 3, 25: 3, 20: 3, 15: 3}, 100).sequences == 3
    assert PackingPlan({1: 10**12}, 100).sequences == 10**10
    assert PackingPlan({}, 100).sequences == 0


def test_matrix_counts_every_word_of_every_text(docs):
    shards, labels = document_term_matrix(docs.select("doc_id", "text"))
    found = {r.doc_id: (r.n_words, r.n_distinct) for r in row_totals(shards).collect()}
    words = [(t or "").encode().split() for t in TEXTS]
    assert found == {**{i: (len(w), len(set(w))) for i, w in enumerate(words)}, None: (2, 2)}
    ids = {r.word.encode(): r.word_id for r in dictionary(shards, labels).collect()}
    assert ids.keys() == {w for text in words for w in text} and len(set(ids.values())) == len(ids)


def test_audit_equals_its_sql(spark, docs):
    docs = docs.dropna(subset="doc_id").dropDuplicates(["doc_id"])
    labels = spark.createDataFrame(
        [(i, i % 2, (i % 3 == 0) + 0 if i % 5 else None) for i in range(0, 30, 2)], "doc_id long, quality int, toxic int"
    )
    con = duckdb.connect()
    for name, rows in (("documents", docs), ("labels", labels)):
        con.register(name, rows.toArrow())
    got = audit_filters(docs, labels)
    assert sorted(map(tuple, got.collect())) == sorted(con.execute(FILTER_AUDIT_SQL).fetchall())
    assert got.count() == 3 * 120 * 5
    assert audit_filters(docs.limit(0), labels).count() == 0

"""The document operators on small rows made up for these tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moodtide.llm import decontaminate, language_model, line_quality, url_cascade
from moodtide.llm.gru import Gru
from moodtide.llm.language import LanguageNetwork, learn_languages
from moodtide.llm.pairwise_quality import PairwiseQuality
from moodtide.llm.private import BLOCK, bare_text, find_entities, mask_private
from moodtide.llm.toxicity import ToxicityChain
from moodtide.llm.words import word_batches

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = "one two three four five six seven " * 3000
ODD = [None, "", " \n\t", "a", "A a\na  a\r", "é x y\x1cz", "#* $%&|<>", "same line\nsame line\nx", LONG, LONG]
DOCS = "doc_id long, text string, lang string, source string, n_links int, held_out string"


def rows(texts):
    """Documents with extra columns whose names clash with results."""
    return [(i, t, None, "s", 5, "x") for i, t in enumerate(texts)]


def test_words_follow_the_pattern():
    found = []
    for batch in word_batches(pa.array(ODD, pa.string())):
        words = [bytes(batch.data[a:b]).decode() for a, b in zip(batch.starts, batch.ends)]
        found += [words[a:b] for a, b in zip(batch.first, batch.first[1:])]
    assert found == [WORD.findall(t or "") for t in ODD]


def test_recurrent_gradients_match_differences():
    draw = np.random.default_rng(0)
    gru = Gru.random(7, 5, draw)
    gru.inputs, gru.states = gru.inputs.astype(float), gru.states.astype(float)
    x, h, d = draw.integers(0, 7, (6, 4)), draw.normal(size=(4, 5)), draw.normal(size=(6, 4, 5))
    kept = []
    gru.run(x, h, kept)
    for p, g in zip(gru.parameters, gru.gradients(x, kept, d)):
        for place in [tuple(draw.integers(0, n) for n in p.shape) for _ in range(5)]:
            sides = []
            for step in (0.01, -0.01):
                p[place] += step
                sides.append(float((gru.run(x, h) * d).sum()))
                p[place] -= step
            assert (sides[0] - sides[1]) / 0.02 == pytest.approx(float(g[place]), abs=2e-3)


def test_line_quality_facts_equal_a_plain_count(spark):
    found = line_quality.judge_quality(spark.createDataFrame(rows(ODD), DOCS)).orderBy("doc_id").collect()
    for r, text in zip(found, ODD, strict=True):
        text = text or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed and not r.kept


def test_lines_that_a_host_repeats_are_removed(spark):
    own = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(12)]
    menu = " ".join(f"menu{k}" for k in range(70))
    docs = spark.createDataFrame(rows([f"{t}\n{menu.upper() if i % 2 else menu}" for i, t in enumerate(own)] + own[:1] * 9), DOCS)
    judged = line_quality.judge_quality(docs, max_texts=10).orderBy("doc_id").collect()
    assert [r.kept for r in judged] == [False] * 12 + [True] * 9
    assert {r.n_left for r in judged} == {60}


def test_repeated_lines_are_judged_by_the_size_of_their_host(spark):
    menu = "\n".join(" ".join(f"menu{i}x{k}" for k in range(10)) for i in range(8))
    own = [" ".join(f"w{i}x{k}" for k in range(20)) for i in range(3000)]
    small = [(i, f"{menu}\n{t}", None, "small", 5, "x") for i, t in enumerate(own[:30])]
    large = [(i, f"{menu}\n{t}" if i < 60 else t, None, "large", 5, "x") for i, t in enumerate(own, 30)]
    judged = line_quality.judge_quality(spark.createDataFrame(small + large, DOCS)).orderBy("doc_id").collect()
    assert [r.kept for r in judged[:60]] == [False] * 30 + [True] * 30


def test_language_model_base_scores_and_gain(spark):
    texts = ODD + ["the cat sat on the mat ."] * 30 + ["le chat est sur le lit ,"] * 30
    docs = spark.createDataFrame(rows(texts), DOCS)
    scored = language_model.score_texts(docs, F.col("doc_id") % 5 == 1).orderBy("doc_id").collect()
    tokens = [[*re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in texts]
    counts = Counter(w for i, ws in enumerate(tokens) if i % 5 != 1 for w in ws)
    total, different = sum(counts.values()), len(counts)
    for r, ws in zip(scored, tokens, strict=True):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (different + 1))) for w in ws)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert r.base_score == pytest.approx(base)
    assert sum(r.score for r in scored) > sum(r.base_score for r in scored)
    nothing = language_model.score_texts(docs.limit(0), F.lit(False))
    assert nothing.count() == 0


def test_language_model_learns_from_whole_texts():
    texts = pa.array(["a b c d " * 1500, "", None] + ["a b c d"] * 3000, pa.string())
    keys = np.concatenate([language_model.word_keys(words)[0] for words in word_batches(texts)])
    common, counts = np.unique(keys, return_counts=True)
    order = np.argsort(common != language_model.END, kind="stable")
    model = language_model.LanguageModel.start(common[order], counts[order].astype(float), np.zeros((16, 2)))
    long = model.symbols(language_model.word_keys(next(word_batches(texts[:1])))[0])
    before = model.log_probabilities(long, np.array([0, len(long)])).sum()
    (trained,) = language_model.train_texts(model, 0.01, iter([pa.record_batch([texts], names=["text"])]))
    assert trained["words"].to_pylist() == [4 * 1500 + 4 * 3000 + len(texts)]
    assert model.log_probabilities(long, np.array([0, len(long)])).sum() > before


def test_cascade_is_exact_and_longest_rule_wins(spark):
    urls = [None, "no scheme", "http://X.org", "http://a.example.org/es/1", "ftp://B.Bad.net/p?q", "http://notbad.net/x#y"]
    urls += [f"http://h{i}.net/{i}" for i in range(400)] + [f"http://h{i}.bad.net/{i}" for i in range(300)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_cascade.judge_urls(pages, spark.createDataFrame([("bad.net",)], "domain string")).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found[:6]] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("x.org", "", None, "allow"),
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("b.bad.net", "/p", None, "block"),
        ("notbad.net", "/x", None, "allow"),
    ]
    assert [r.listed for r in found[6:]] == [False] * 400 + [True] * 300
    assert url_cascade.judge_urls(pages.limit(0)).count() == 0


def test_edited_benchmark_items_are_found():
    item = "the quick brown fox jumps over the lazy dog near the old river bank"
    search = decontaminate.ItemSearch([(1, item), (2, "short")])
    assert search.search(f"before {item.replace('quick', 'quack')} after") == [{"item_id": 1, "distance": 1}]
    assert search.search(None) == search.search("") == search.search("the quick brown cat and nothing else") == []


def test_benchmark_matches_equal_plain_edit_distances():
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcd") for _ in range(draw.randint(1, 5)))
    items = [" ".join(word() for _ in range(n)) for n in (1, 3, 6, 8, 12, 20, 40) for _ in range(6)]
    search = decontaminate.ItemSearch(list(enumerate(items)))

    def distance(item: str, text: str) -> int:
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            last, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(last[j - 1] + (a != b), last[j] + 1, row[-1] + 1))
        return min(row)

    for _ in range(150):
        copy = list(draw.choice(items))
        for _ in range(draw.randint(0, 3)):
            copy[draw.randrange(len(copy))] = draw.choice(["", "a", "b", "cd"])
        text = decontaminate.normalise(f"{word()} {word()} {''.join(copy)} {word()}")
        expected = []
        for i, item in enumerate(items):
            if len(item) < 20:
                expected += [(i, 0)] if f" {item} " in f" {text} " else []
            elif (d := distance(item, text)) <= len(item) // 20:
                expected.append((i, d))
        assert [(m["item_id"], m["distance"]) for m in search.search(text)] == expected


def test_short_benchmark_items_drop_no_document(spark):
    item = "the quick brown fox jumps over the lazy dog"
    searches = [decontaminate.ItemSearch([(1, "yes"), (2, item)])]
    texts = [None, "", "yes", "he said yes", f"a {item} b", f"a {item} b"]
    kept = decontaminate.drop_contaminated(spark.createDataFrame(rows(texts), DOCS), searches)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3]


def test_short_benchmark_items_are_found_as_whole_words():
    search = decontaminate.ItemSearch([(1, "Who is Ann?"), (2, "谁写了这本书？"), (3, "?")])
    assert search.search("So: who is Ann") == [{"item_id": 1, "distance": 0}]
    assert search.search("问题。谁写了这本书？答案") == [{"item_id": 2, "distance": 0}]
    assert search.search("who is Anna, who was Ann") == []


def test_personal_data_is_masked(spark):
    # Made-up addresses and numbers.
    texts = [None, "", "write to a.b@c.example.org now", "host 10.0.0.256 or 10.0.0.1", "call +1 (555) 010-9999 today"]
    masked = [r.text for r in mask_private(spark.createDataFrame(rows(texts), DOCS)).orderBy("doc_id").collect()]
    assert masked == [None, "", "write to [EMAIL] now", "host 10.0.0.256 or [IP]", "call [PHONE] today"]


def test_terms_that_reveal_an_entity_are_masked_everywhere(spark):
    # Made-up names and addresses.
    filler = " ".join(f"common{k}" for k in range(60))
    texts = [f"{filler} plain{i % 20}" for i in range(400)] + [f"{filler} plain{i % 20} number {i}" for i in range(400)]
    texts += [f"Quillon {filler} (quillon) a@x.example {filler} QUILLON{end}" for end in ("", " ", ".")]
    masked = [r.text for r in mask_private(spark.createDataFrame(rows(texts), DOCS)).orderBy("doc_id").collect()]
    assert masked[:800] == texts[:800]
    assert masked[800:] == [f"[TERM] {filler} ([TERM]) [EMAIL] {filler} [TERM]{end}" for end in ("", " ", ".")]


def test_copies_do_not_hide_a_revealing_term(spark):
    # Made-up names and addresses.
    texts = [f"common words number {i}" for i in range(400)]
    texts += [f"common words by Quillon at a@x.example {end}" for end in ("common", "words", "number")] * 200
    masked = [r.text for r in mask_private(spark.createDataFrame(rows(texts), DOCS)).orderBy("doc_id").collect()]
    assert masked[:400] == texts[:400]
    assert all("[TERM] at" in t or "[TERM] [TERM]" in t for t in masked[400:])
    assert not any("Quillon" in t for t in masked)


@pytest.mark.parametrize("n", [1, 2])
def test_a_name_beside_a_rare_address_is_masked(spark, n):
    # Made-up names and addresses.
    texts = [f"write to the office number {i % 50} {i}" for i in range(600)]
    texts += [f"write to Quillon the office a@x.example number {i}" for i in range(n)]
    masked = [r.text for r in mask_private(spark.createDataFrame(rows(texts), DOCS)).orderBy("doc_id").collect()]
    assert masked[:600] == texts[:600]
    assert masked[600:] == [f"write to [TERM] the office [EMAIL] number {i}" for i in range(n)]


def test_classifiers_learn_and_take_odd_texts():
    odd = pa.array(ODD, pa.string())
    good, bad = ["A calm text about rivers and hills.", "Plain words again."] * 40, ["BUY!! NOW!! $$$ ***", "WIN | WIN | WIN ###"] * 40
    label = np.array([1] * 80 + [0] * 80)
    quality = PairwiseQuality.fit(good + bad, label)
    assert ((quality.scores(pa.array(good + bad)) >= 0.3) == label).all()
    toxic = ToxicityChain.fit(good + bad, np.column_stack([1 - label, 1 - label]), ["low_grade", "toxicity"])
    assert ((toxic.probabilities(pa.array(good + bad))[:, 1] < 0.5) == label).all()
    network = LanguageNetwork.fit(["the thing with that"] * 30 + ["der nicht ein zug"] * 30, ["en"] * 30 + ["de"] * 30, steps=150)
    assert network.probabilities(pa.array(["that thing", "ein zug"])).argmax(axis=1).tolist() == [1, 0]
    for found in (quality.scores(odd), toxic.probabilities(odd), network.probabilities(odd)):
        assert len(found) == len(ODD) and np.isfinite(found).all()
    for empty in (PairwiseQuality.fit([], np.zeros(0)).scores(odd), ToxicityChain.fit([], np.zeros((0, 1)), ["x"]).probabilities(odd)):
        assert len(empty) == len(ODD)
    assert LanguageNetwork.fit([], []).languages == []


def test_every_language_is_learned_however_many_there_are(spark):
    """The languages are made up: each has its own letter."""
    texts = [(i, f"{chr(0x4E00 + i % 320) * 3} " * 5, f"x{i % 320}", "s", 5, "x") for i in range(640)]
    network = learn_languages(spark.createDataFrame(texts, DOCS), steps=20)
    assert network.languages == sorted({t[2] for t in texts})
    found = network.probabilities(pa.array([t[1] for t in texts[:5]] + [None]))
    assert found.shape == (6, 320) and found.sum(axis=1).round(3).tolist() == [1] * 5 + [0]


def test_private_data_in_texts_with_more_spans_than_a_block(spark):
    """The addresses are made up for the test."""
    texts = [" ".join(f"é{i} user{i}@mail{i % 7}.example.org" for i in range(n)) + " end" for n in (0, 1, BLOCK, BLOCK + 1, 40 * BLOCK + 3)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, ""])], "doc_id bigint, text string")
    found = find_entities(docs).select("doc.doc_id", "doc.text", "found.email", bare_text().alias("bare")).collect()
    assert len(found) == len(texts) + 2
    for r in found:
        want = [(*m.span(), m.group()) for m in re.finditer(r"[\w.]+@[\w.]+", r.text or "")]
        assert [tuple(s) for s in r.email] == want
        assert r.bare == (None if r.text is None else re.sub(r"[\w.]+@[\w.]+", lambda m: " " * len(m.group()), r.text))


def test_quality_cut_counts_every_labelled_text(spark, monkeypatch):
    from moodtide.llm import pairwise_quality as quality

    # Made-up texts: the more bars, the worse; those with up to 20 are good.
    docs = spark.createDataFrame([(i, "word " * 40 + "| " * (i % 41)) for i in range(820)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 41 <= 20) as quality")
    monkeypatch.setattr(quality, "SAMPLE_PER_VALUE", 1)
    model = quality.learn_quality(docs, labels)
    rated = docs.join(labels, "doc_id").select("quality", (model.column(docs["text"]) >= quality.GOOD).cast("int").alias("got"))
    assert rated.filter("quality != got").count() == 0

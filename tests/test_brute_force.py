"""Queries without expected-result SQL, checked against straightforward Python
over the same rows, or against the bounds their approximations promise."""

import json
import math
import os
from datetime import datetime
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from moodtide.plans import audience_reports, cloud, feed_reports, lexicon_reports, posts_reports
from moodtide.plans import store_reports


def lexicon_map(spark, d):
    return {r.term: r.feel for r in lexicon_reports.load_lexicon(spark, d).collect()}


def py_term(token):
    return (token[1:] if token.startswith("#") else token).lower()


def post_rows(spark, d):
    return posts_reports.read_posts(spark, d).select("post_id", "text").collect()


def test_tokenize_matches_python_split(spark, sf001):
    expected = Counter()
    for r in post_rows(spark, sf001):
        if r.text is None:
            continue
        for i, tok in enumerate(r.text.split(" ")):
            if py_term(tok) != "":
                expected[(r.post_id, i, tok, py_term(tok))] += 1
    got = Counter(tuple(r) for r in posts_reports.tokenize(spark, sf001).collect())
    assert got == expected


def java_double(x):
    if x == 0 or 1e-3 <= abs(x) < 1e7:
        s = repr(x)
        return s if ("." in s or "e" in s or "inf" in s or "nan" in s) else s + ".0"
    mant, exp = f"{x!r}".split("e") if "e" in repr(x) else (repr(x), "0")
    m = float(mant)
    e = int(exp)
    while abs(m) >= 10:
        m /= 10
        e += 1
    while abs(m) < 1:
        m *= 10
        e -= 1
    ms = repr(m)
    return f"{ms}E{e}"


def test_geo_points_format(spark, sf001):
    rows = posts_reports.read_posts(spark, sf001).select("post_id", "geo").collect()
    expected = Counter()
    for r in rows:
        if r.geo is not None and r.geo.lat is not None and r.geo.lon is not None:
            expected[(r.post_id, f"{java_double(r.geo.lat)},{java_double(r.geo.lon)}")] += 1
    got = Counter(tuple(r) for r in posts_reports.geo_points(spark, sf001).collect())
    assert got == expected


def test_unmatched_hashtags_brute_force(spark, sf001):
    lex = lexicon_map(spark, sf001)
    uses = Counter()
    for r in post_rows(spark, sf001):
        for tok in (r.text or "").split(" ") if r.text else []:
            t = py_term(tok)
            if tok.startswith("#") and t != "" and t not in lex:
                uses[t] += 1
    top = sorted(uses.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:50]
    got = [(r.rank, r.term, r.uses) for r in lexicon_reports.unmatched_hashtags(spark, sf001).orderBy("rank").collect()]
    assert got == [(i + 1, t, n) for i, (t, n) in enumerate(top)]


def test_approx_top_terms_bounds(spark, sf001):
    counts = Counter(r.term for r in posts_reports.tokenize(spark, sf001).select("term").collect())
    n = sum(counts.values())
    got = {r.term: r.est for r in posts_reports.approx_top_terms(spark, sf001).collect()}
    assert {t for t, c in counts.items() if c > 0.002 * n} <= got.keys()
    for term, est in got.items():
        assert abs(est - counts[term]) <= 0.0005 * n
        assert counts[term] >= 0.001 * n


def test_approx_distinct_authors_tolerance(spark, sf001):
    exact = {(r.day, r.feel): r.authors for r in audience_reports.distinct_authors_per_feeling(spark, sf001).collect()}
    approx = {(r.day, r.feel): r.approx_authors
              for r in audience_reports.approx_distinct_authors_per_feeling(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    errs = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_arrival_lag_quantiles_rank_tolerance(spark, sf01):
    p = posts_reports.read_posts(spark, sf01).where(F.col("arrived_at").isNotNull())
    p = p.select(F.hour("created_at").alias("h"), F.to_date("created_at").alias("d"),
                 ((F.unix_micros("arrived_at") - F.unix_micros("created_at")) / 1e6).alias("lag")).toPandas()
    got = posts_reports.arrival_lag_quantiles(spark, sf01).toPandas()
    for _, r in got.iterrows():
        import datetime as dt
        lags = sorted(p[(p.h == r.hour) & (p.d == dt.date(int(r.year), int(r.month), int(r.day)))].lag)
        assert len(lags) == r.n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            want = math.ceil(q * len(lags))
            ranks = [i + 1 for i, x in enumerate(lags) if abs(x - v) < 1e-9]
            assert ranks and min(abs(k - want) for k in ranks) <= 0.01 * len(lags) + 1e-9


def test_author_bursts_brute_force(spark, sf001):
    posts = posts_reports.read_posts(spark, sf001).select("post_id").distinct().count()
    rows = audience_reports.author_bursts(spark, sf001).collect()
    assert sum(r.posts for r in rows) == posts
    ment = audience_reports.post_dominant_feeling(spark, sf001).agg(F.sum("total")).first()[0]
    assert sum(r.mentions for r in rows) == ment
    raw = spark.read.parquet(os.path.join(sf001, "posts.parquet")).groupBy("post_id").agg(
        F.min("author_id").alias("a"), F.min("created_at").alias("c")).collect()
    by_author = defaultdict(list)
    for r in raw:
        by_author[r.a].append(r.c)
    sessions = set()
    for a, ts in by_author.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > 300:
                sessions.add((a, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        sessions.add((a, start, prev, n))
    assert {(r.author_id, r.start, r.end, r.posts) for r in rows} == sessions


def test_feeling_spikes_brute_force(spark, sf01):
    series = cloud.sentiment_cloud(spark, sf01).select("tick", "feel", "weight").toPandas()
    expected = set()
    for feel, g in series.sort_values("tick").groupby("feel"):
        w = g.weight.tolist()
        ticks = g.tick.tolist()
        for i in range(30, len(w)):
            base = sum(w[i - 30:i]) / 30
            if w[i] >= 20 and w[i] > 3 * base:
                expected.add((ticks[i], feel))
    got = {(r.tick, r.feel) for r in cloud.feeling_spikes(spark, sf01).collect()}
    assert {(pd.Timestamp(t).to_pydatetime().replace(tzinfo=None), f) for t, f in got} == \
        {(pd.Timestamp(t).to_pydatetime().replace(tzinfo=None), f) for t, f in expected}


def test_zero_filled_counts_from_sliding(spark, sf001):
    sliding = cloud.sliding_counts(spark, sf001)
    filled = cloud.zero_filled_counts(spark, sf001)
    key = ["feel", "year", "month", "day", "hour"]
    assert filled.where("weight > 0").exceptAll(sliding).isEmpty()
    assert sliding.exceptAll(filled.where("weight > 0")).isEmpty()
    u = sliding.agg(F.max("tick")).first()[0]
    spans = filled.groupBy(*key).agg(F.min("tick").alias("lo"), F.max("tick").alias("hi"), F.count("*").alias("n"))
    firsts = sliding.groupBy(*key).agg(F.min("tick").alias("first"))
    j = spans.join(firsts, key).collect()
    assert len(j) == firsts.count()
    for r in j:
        assert r.lo == r.first
        assert (r.hi - u).total_seconds() == 10
        assert r.n == (r.hi - r.lo).total_seconds() / 10 + 1


def test_publish_snapshots_brute_force(spark, sf001):
    log = spark.read.parquet(os.path.join(sf001, "weight_log.parquet")).distinct().collect()
    secs = [r.written_at.timestamp() for r in log]
    lo, hi = math.ceil(min(secs) / 10) * 10, math.ceil(max(secs) / 10) * 10
    batches = defaultdict(lambda: [0, None])
    for r in log:
        b = batches[(r.feel, r.batch_id)]
        b[0] += r.weight
        b[1] = r.written_at.timestamp()
    expected = {}
    for t in range(int(lo), int(hi) + 1, 10):
        best = {}
        for (feel, bid), (w, at) in batches.items():
            if t - 300 < at <= t and (feel not in best or (at, bid) > best[feel][1:]):
                best[feel] = (w, at, bid)
        if best:
            ws = [v[0] for v in best.values()]
            mn, mx = min(ws), max(ws)
            items = sorted(best.items(), key=lambda kv: (-kv[1][0], kv[0].encode()))
            sizes = [(f, int((v[0] - mn) / (mx - mn) * 100) if mx != mn else 0) for f, v in items]
            expected[t] = [{"text": f, "size": s} for f, s in sizes]
        else:
            expected[t] = []
    got = {r.tick.timestamp(): json.loads(r.payload) for r in store_reports.publish_snapshots(spark, sf001).collect()}
    assert got == expected
    one = store_reports.publish_snapshots(spark, sf001).first().payload
    assert " " not in one.replace("\\u0020", "")


def test_feed_payload_parse_brute_force(spark, sf001):
    feed = spark.read.parquet(os.path.join(sf001, "subscriber_feed.parquet")).collect()
    snaps = {}
    for r in feed:
        snaps[(r.client_id, r.tick)] = r.payload
    expected = set()
    for (c, t), p in snaps.items():
        try:
            items = json.loads(p)
        except ValueError:
            continue
        ok = isinstance(items, list) and all(
            isinstance(e, dict) and isinstance(e.get("text"), str) and isinstance(e.get("size"), int)
            and not isinstance(e.get("size"), bool) for e in items)
        if ok:
            for i, e in enumerate(items):
                expected.add((c, t, i + 1, e["text"], e["size"]))
    got = {tuple(r) for r in feed_reports.feed_payload_parse(spark, sf001).collect()}
    assert got == expected


def test_hourly_table_merge_equals_table_and_rerun_is_noop(spark, sf001, tmp_path):
    table = cloud.hourly_feeling_table(spark, sf001)
    out = str(tmp_path / "merged")
    merged = cloud.hourly_table_merge(spark, sf001, out=out)
    assert merged.exceptAll(table).isEmpty() and table.exceptAll(merged).isEmpty()
    again = cloud.hourly_table_merge(spark, sf001, out=out)
    assert again.exceptAll(table).isEmpty() and table.exceptAll(again).isEmpty()


def test_hourly_table_rewrite_replaces_only_that_day(spark, sf001, tmp_path):
    from moodtide.operators.hourly_store import read_hourly_table, write_hourly_table
    out = str(tmp_path / "hourly")
    counts = cloud.hourly_counts(spark, sf001)
    write_hourly_table(counts, out)
    write_hourly_table(counts.where("day = 29").withColumn("weight", F.lit(1).cast("long")), out)
    back = read_hourly_table(spark, out)
    assert back.where("day = 29").agg(F.max("weight")).first()[0] == 1
    assert back.where("day != 29").exceptAll(counts.where("day != 29")).isEmpty()
    assert back.count() == counts.count()


def test_sampled_posts(spark, sf001):
    got = audience_reports.sampled_posts_per_feeling(spark, sf001)
    m = posts_reports.match_feelings(spark, sf001).select("feel", "post_id").distinct()
    assert got.select("feel", "post_id").exceptAll(m).isEmpty()
    n = {r.feel: r["count"] for r in m.groupBy("feel").count().collect()}
    per = {r.feel: r["count"] for r in got.groupBy("feel").count().collect()}
    assert per == {f: min(100, c) for f, c in n.items()}
    assert got.select("feel", "post_id").distinct().count() == got.count()
    texts = {r.post_id: r.text for r in posts_reports.read_posts(spark, sf001).collect()}
    assert all(texts[r.post_id] == r.text for r in got.collect())


def test_read_posts_keeps_every_row(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "posts.parquet"))
    got = posts_reports.read_posts(spark, sf001)
    assert got.count() == raw.count()
    assert got.where(F.col("arrival_time") != F.coalesce("arrived_at", "created_at")).isEmpty()


def test_sampling_seeds_differ_and_cover(spark, sf001):
    a = {(r.feel, r.post_id) for r in audience_reports.sampled_posts_per_feeling(spark, sf001, seed=1).collect()}
    b = {(r.feel, r.post_id) for r in audience_reports.sampled_posts_per_feeling(spark, sf001, seed=2).collect()}
    assert len(a) == len(b) and a != b


def test_late_post_report_tells_rows_apart_by_where_a_null_stands(spark):
    from moodtide.operators.arrivals import late_post_report
    from moodtide.sources.posts import POSTS_SCHEMA

    at = datetime(2024, 2, 29, 12, 0)
    rows = [(1, 1, at, at, None, "en", "en", None), (1, 1, at, at, "en", None, "en", None), (1, 1, at, at, "en", "en", None, None)]
    report = late_post_report(spark.createDataFrame(rows + rows, POSTS_SCHEMA)).collect()
    assert [r.posts for r in report] == [3]


def test_hourly_tables_without_a_mention_are_empty(spark, tmp_path):
    from moodtide.operators.hourly_store import merge_load, read_hourly_table, read_merged, write_hourly_table

    none = spark.createDataFrame([], "feel string, year int, month int, day int, hour int, weight bigint")
    write_hourly_table(none, str(tmp_path / "hourly"))
    merge_load(none, str(tmp_path / "merged"), "first")
    assert read_hourly_table(spark, str(tmp_path / "hourly")).count() == 0
    assert read_merged(spark, str(tmp_path / "merged")).count() == 0


def test_unlisted_term_feelings(spark, sf001):
    lexicon = lexicon_map(spark, sf001)
    posts = {r.post_id: set() for r in post_rows(spark, sf001)}
    for r in posts_reports.tokenize(spark, sf001).collect():
        posts[r.post_id].add(r.term)
    pairs, of_term, of_feel = Counter(), Counter(), Counter()
    for terms in posts.values():
        feels, unlisted = {lexicon[t] for t in terms if t in lexicon}, {t for t in terms if t not in lexicon}
        of_term.update(unlisted)
        of_feel.update(feels)
        pairs.update((t, f) for t in unlisted for f in feels)
    want = {
        (t, f): (t, f, n, of_term[t], of_feel[f], pytest.approx(n / of_term[t] / (of_feel[f] / len(posts))))
        for (t, f), n in pairs.items()
    }
    got = lexicon_reports.unlisted_term_feelings(spark, sf001).collect()
    assert len(got) == len(want)
    assert all(tuple(r) == want[r.term, r.feel] for r in got)


def test_a_corrected_load_replaces_all_of_the_earlier_one(spark, tmp_path):
    from moodtide.operators.hourly_store import merge_load, read_merged

    schema, path = "feel string, year int, month int, day int, hour int, weight bigint", str(tmp_path / "merged")
    counts = lambda *days: spark.createDataFrame([("sad", 2024, 2, day, 5, 3) for day in days], schema)
    merge_load(counts(27, 28), path, "first")
    merge_load(counts(28), path, "second")
    merge_load(counts(28), path, "first")
    assert [tuple(r) for r in read_merged(spark, path).collect()] == [("sad", 2024, 2, 28, 5, 6)]
    merge_load(counts(), path, "first")
    assert [tuple(r) for r in read_merged(spark, path).collect()] == [("sad", 2024, 2, 28, 5, 3)]


@pytest.mark.parametrize("common_share", [1e-4, 0.01, 2.0])
def test_predict_feelings_leaves_each_post_out_of_its_own_model(spark, sf001, monkeypatch, common_share):
    from moodtide.operators import prediction

    monkeypatch.setattr(prediction, "COMMON_SHARE", common_share)
    lexicon, texts = lexicon_map(spark, sf001), defaultdict(set)
    for r in post_rows(spark, sf001):
        texts[r.post_id].add(r.text or "")
    known, terms = {}, {}
    for post, found in texts.items():
        every = [t for text in found for t in map(py_term, text.split(" ")) if t]
        feels = Counter(lexicon[t] for t in every if t in lexicon)
        known[post] = min(feels, key=lambda f: (-feels[f], f)) if feels else None
        terms[post] = {t for t in every if t not in lexicon}
    posts = [p for p in terms if terms[p]]
    of_feel = Counter(known[p] for p in posts if known[p])
    pairs = Counter((t, known[p]) for p in posts for t in terms[p])

    def best(post):
        own, n = known[post], sum(of_feel.values()) - (known[post] is not None)
        scores = {}
        for f in of_feel:
            prior = (of_feel[f] - (f == own) + 0.5) / (n + 0.5)
            support = [math.log1p((pairs[t, f] - (f == own)) / (prediction.PRIOR_POSTS * prior)) for t in terms[post] if pairs[t, f]]
            scores[f] = round(math.log(prior) + math.fsum(support), 9)
        return min(scores, key=lambda f: (-scores[f], f))

    got = {r.post_id: (r.feel, r.known) for r in lexicon_reports.predict_feelings(spark, sf001).collect()}
    assert got == {p: (best(p), known[p]) for p in posts}
    labelled = [p for p in posts if known[p]]
    assert sum(got[p][0] == known[p] for p in labelled) > max(of_feel.values())


def test_predict_feelings_without_a_mention_has_no_rows(spark):
    from moodtide.operators.prediction import predict_feelings

    posts = spark.createDataFrame([(1, "nothing listed here"), (2, None), (3, "")], "post_id bigint, text string")
    assert predict_feelings(posts, spark.createDataFrame([("sunny", "joyful")], "term string, feel string")).count() == 0
    posts = posts.union(spark.createDataFrame([(4, "#Sunny day"), (4, "#Sunny day"), (5, "sunny")], posts.schema))
    got = predict_feelings(posts, spark.createDataFrame([("sunny", "joyful")], "term string, feel string")).collect()
    assert sorted((r.post_id, r.feel, r.known) for r in got) == [(1, "joyful", None), (4, "joyful", "joyful")]

"""Small hand-built cases with known answers."""

import pytest
from moodtide.plans import audience_reports, cloud, lexicon_reports, posts_reports
from tests.tables import at, post, write_tables


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    posts = [
        post(1, "Chuffed  #GLOOMY", at(0), at(1)),
        post(2, "meh meh livid! livid\nx", at(2), at(3), author=2),
        post(2, "meh meh livid! livid\nx", at(2), at(40), author=2),   # re-delivered later
        post(3, "##sunny #Sunny SUNNY", at(5), None, author=3),           # unknown arrival
        post(4, None, at(6), at(7)),
        post(5, "", at(6), at(7)),
        post(6, "# blue BLUE déçu", at(100), at(101), author=1),
        post(7, "down in the dumps", at(100), at(101)),
    ]
    return write_tables(spark, str(tmp_path_factory.mktemp("small")), posts)


def test_tokenize_example(spark, small):
    rows = posts_reports.tokenize(spark, small).where("post_id = 1").orderBy("pos").collect()
    assert [(r.pos, r.token, r.term) for r in rows] == [(0, "Chuffed", "chuffed"), (2, "#GLOOMY", "gloomy")]


def test_double_hash_keeps_one(spark, small):
    terms = [r.term for r in posts_reports.tokenize(spark, small).where("post_id = 3").orderBy("pos").collect()]
    assert terms == ["#sunny", "sunny", "sunny"]


def test_lexicon_last_line_wins_and_case_folds(spark, small):
    lex = {r.term: (r.feel, r.line_no) for r in lexicon_reports.load_lexicon(spark, small).collect()}
    assert lex["blue"] == ("calm", 10)
    assert lex["chuffed"] == ("proud", 1)
    assert "" not in lex
    assert lex["down in the dumps"] == ("sad", 8)


def test_matches_count_every_occurrence(spark, small):
    m = posts_reports.match_feelings(spark, small)
    per = {r.post_id: r["count"] for r in m.groupBy("post_id").count().collect()}
    assert per[2] == 4            # meh twice, in each of the two copies; 'livid!' and 'livid\nx' miss
    assert per[3] == 3            # '#sunny' (tagged) and two 'sunny' (joyful)
    assert 7 not in per           # phrases never match
    feels = sorted(r.feel for r in m.where("post_id = 6").collect())
    assert feels == ["calm", "calm", "sad"]


def test_arrival_falls_back_to_creation(spark, small):
    r = posts_reports.match_feelings(spark, small).where("post_id = 3").first()
    assert r.arrival_time == at(5).replace(tzinfo=None) or r.arrival_time.timestamp() == at(5).timestamp()


def test_hour_key_is_utc_across_midnight(spark, small):
    keys = {(r.post_id, r.year, r.month, r.day, r.hour) for r in posts_reports.match_feelings(spark, small).collect()}
    assert (1, 2024, 2, 29, 23) in keys
    assert (6, 2024, 3, 1, 0) in keys


def test_sentiment_cloud_zero_fill_and_end(spark, small):
    rows = cloud.sentiment_cloud(spark, small).collect()
    by_tick = {}
    for r in rows:
        by_tick.setdefault(r.tick.timestamp(), {})[r.feel] = (r.weight, r.size, r.rank)
    ticks = sorted(by_tick)
    nonzero = [t for t in ticks if any(w for w, _, _ in by_tick[t].values())]
    assert ticks[-1] == nonzero[-1] + 10
    assert all(w == 0 for w, _, _ in by_tick[ticks[-1]].values())
    first_tick = at(10).timestamp()        # arrival in [0, 10) -> tick 10
    assert by_tick[first_tick]["proud"][0] == 1
    for t in ticks:                         # once seen, a feeling is in every later tick
        if t >= first_tick:
            assert "proud" in by_tick[t]
    for t in ticks:
        ranks = sorted(v[2] for v in by_tick[t].values())
        assert ranks == list(range(1, len(ranks) + 1))


def test_post_dominant_feeling_counts_one_copy(spark, small):
    r = {x.post_id: x for x in audience_reports.post_dominant_feeling(spark, small).collect()}
    assert (r[2].feel, r[2].mentions, r[2].total) == ("bored", 2, 2)
    assert (r[3].feel, r[3].mentions, r[3].total) == ("joyful", 2, 3)
    assert (r[6].feel, r[6].mentions, r[6].total) == ("calm", 2, 3)


def test_unmatchable_terms(spark, small):
    got = {(r.term, r.reason) for r in lexicon_reports.unmatchable_lexicon_terms(spark, small).collect()}
    assert got == {("down in the dumps", "space")}


def _all():
    from pyspark.sql import Window
    return Window.partitionBy()


def test_lexicon_line_without_comma_fails_with_its_number(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), [post(1, "x", at(0))], ["a,b", "no comma here", "c,d"])
    with pytest.raises(Exception, match="lexicon line 2 has no comma"):
        lexicon_reports.read_lexicon(spark, folder).collect()


def test_missing_column_fails_schema_check(spark, tmp_path):
    spark.createDataFrame([(1, "x")], "post_id long, text string").write.parquet(str(tmp_path / "posts.parquet"))
    with pytest.raises(ValueError, match="column 'author_id' is missing"):
        posts_reports.read_posts(spark, str(tmp_path))

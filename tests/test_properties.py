"""Properties of the windowed counts and the cloud over generated posts
(all made up by Hypothesis for the tests)."""

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodtide.operators import counts as C
from moodtide.plans import cloud, inputs
from tests.tables import at, post, write_tables

WORDS = ["sunny", "#Sunny", "GLOOMY", "meh", "meh!", "blue", "Blue", "x", "", "#", "down", "déçu", "Chuffed"]

texts = st.lists(st.sampled_from(WORDS), min_size=0, max_size=6).map(" ".join)
posts_st = st.lists(
    st.tuples(texts, st.integers(0, 400), st.one_of(st.none(), st.integers(-5, 200))),
    min_size=1, max_size=25,
)


def build(spark, rows):
    built = []
    for i, (text, created, delay) in enumerate(rows):
        arrived = None if delay is None else at(created + delay)
        built.append(post(i, text, at(created), arrived, author=i % 3))
    return write_tables(spark, tempfile.mkdtemp(prefix="moodtide-prop-"), built)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=posts_st)
def test_window_properties(spark, rows):
    data = build(spark, rows)
    mentions = inputs.mentions(spark, data)
    n = mentions.count()
    sliding = cloud.sliding_counts(spark, data)
    assert (sliding.agg(F.sum("weight")).first()[0] or 0) == 6 * n
    windowed = C.sliding_from_tumbling(C.tumbling_counts(mentions), ("feel", *C.HOUR_KEY))
    windowed = windowed.select("tick", "feel", *C.HOUR_KEY, "weight")
    assert windowed.exceptAll(sliding).isEmpty() and sliding.exceptAll(windowed).isEmpty()
    shuffled = C.sliding_counts(mentions.repartition(5, "pos")).select("tick", "feel", *C.HOUR_KEY, "weight")
    assert shuffled.exceptAll(sliding).isEmpty() and sliding.exceptAll(shuffled).isEmpty()

    c = cloud.sentiment_cloud(spark, data).collect()
    by_tick = {}
    for r in c:
        assert 0 <= r.size <= 100
        by_tick.setdefault(r.tick, []).append(r)
    for rs in by_tick.values():
        rs.sort(key=lambda r: r.weight)
        assert [r.size for r in rs] == sorted(r.size for r in rs)
        if len({r.weight for r in rs}) > 1:
            assert rs[0].size == 0 and rs[-1].size == 100

"""Streaming jobs over small hand-built post files: results equal the batch
jobs over the same rows, across a stop and restart."""

from pyspark.sql import functions as F

from moodtide.plans import cloud, inputs
from moodtide.sources.posts import POSTS_SCHEMA
from moodtide.streaming import counts_stream as KS
from moodtide.streaming import dedup as DS
from tests.tables import at, post, write_tables

# Made-up posts: two arrival waves a few minutes apart, a re-delivery whose
# later copy comes first in its file, and an end-of-input post without text
# a day later that closes every open window.
WAVE1 = [
    post(1, "sunny gloomy", at(0), at(1)),
    post(2, "meh", at(3), at(12)),
    post(2, "meh", at(3), at(4)),
    post(3, "#SUNNY sunny", at(20), None),
]
WAVE2 = [
    post(4, "blue gloomy meh", at(200), at(205)),
    post(5, "Chuffed", at(230), at(231)),
    post(1, "sunny gloomy", at(0), at(240)),
]
HEARTBEAT = [post(-1, None, at(86_400), at(86_400))]


def cached_rdds(spark):
    return set(spark.sparkContext._jsc.getPersistentRDDs().keySet())


def stage(spark, folder, rows):
    spark.createDataFrame(rows, POSTS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_checkpointed_counts_resume(spark, tmp_path):
    data = write_tables(spark, str(tmp_path / "tables"), WAVE1 + WAVE2)
    lex = inputs.lexicon(spark, data)
    src, out, chk = (str(tmp_path / n) for n in ("src", "out", "chk"))

    def run():
        KS.checkpointed_counts(spark, src, lex, out, chk, watermark="30 seconds", available_now=True).awaitTermination()

    stage(spark, src, WAVE1)
    run()
    stage(spark, src, WAVE2 + HEARTBEAT)
    run()
    got = KS.read_counts(spark, out)
    want = cloud.sliding_counts(spark, data)
    assert got.count() == want.count()
    assert got.exceptAll(want).isEmpty()


def test_dedup_stream_keeps_earliest_copy(spark, tmp_path):
    src, out, chk = (str(tmp_path / n) for n in ("src", "out", "chk"))

    def run():
        DS.dedup_posts_stream(spark, src, out, chk, available_now=True).awaitTermination()

    cached_before = cached_rdds(spark)
    stage(spark, src, WAVE1)
    run()
    stage(spark, src, WAVE2)
    run()
    run()
    rows = {r.post_id: r for r in DS.read_deduped(spark, out).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    # Nothing a micro-batch cached outlives the batch.
    assert cached_rdds(spark) == cached_before
    assert rows[2].arrival_time.timestamp() == at(4).timestamp()
    assert rows[1].arrival_time.timestamp() == at(1).timestamp()
    assert rows[3].arrival_time.timestamp() == at(20).timestamp()


def test_dedup_stream_keeps_seen_ids_on_disk(spark, tmp_path):
    src, out, chk, old = (str(tmp_path / n) for n in ("src", "out", "chk", "old"))

    def disk_state(checkpoint):
        query = DS.dedup_posts_stream(spark, src, out, checkpoint, available_now=True)
        query.awaitTermination()
        return "rocksdbSstFileSize" in query.lastProgress["stateOperators"][0]["customMetrics"]

    stage(spark, src, WAVE1)
    assert disk_state(chk)
    assert spark.conf.get(DS.STATE_STORE, None) is None
    # A store that the session names is used, and a checkpoint begun with it goes on with it.
    spark.conf.set(DS.STATE_STORE, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    try:
        assert not disk_state(old)
    finally:
        spark.conf.unset(DS.STATE_STORE)
    stage(spark, src, WAVE2)
    assert not disk_state(old)


def test_report_stream_publishes_every_tick_once(spark, tmp_path, sf001):
    import os

    from moodtide.plans import store_reports
    from moodtide.streaming import report_stream as RS
    log = spark.read.parquet(os.path.join(sf001, "weight_log.parquet"))
    src, out, chk = (str(tmp_path / n) for n in ("log", "out", "chk"))
    cut = log.agg(F.percentile_approx(F.unix_seconds("written_at"), 0.5)).first()[0]
    log.where(F.unix_seconds("written_at") <= cut).write.parquet(src)
    RS.report_stream(spark, src, out, chk, available_now=True).awaitTermination()
    log.where(F.unix_seconds("written_at") > cut).write.mode("append").parquet(src)
    RS.report_stream(spark, src, out, chk, available_now=True).awaitTermination()
    got = RS.read_published(spark, out)
    want = store_reports.publish_snapshots(spark, sf001)
    assert got.count() == want.count() == got.select("tick").distinct().count()
    assert got.exceptAll(want).isEmpty()


def test_event_time_stream_drops_posts_behind_watermark(spark, tmp_path):
    first = [post(1, "sunny", at(0), at(1)), post(2, "meh", at(100), at(101))]
    late = [post(3, "sunny", at(20), at(150)), post(4, "gloomy", at(140), at(150))]
    data = write_tables(spark, str(tmp_path / "tables"), first + late)
    lex = inputs.lexicon(spark, data)
    src, out, chk = (str(tmp_path / n) for n in ("src", "out", "chk"))

    def run():
        KS.event_time_counts(spark, src, lex, out, chk, watermark="10 seconds", available_now=True).awaitTermination()

    stage(spark, src, first)
    run()
    stage(spark, src, late + HEARTBEAT)
    run()
    got = KS.read_counts(spark, out)
    assert got.where("feel = 'joyful'").agg(F.sum("weight")).first()[0] == 6     # post 3 was too late
    assert got.where("feel = 'sad'").agg(F.sum("weight")).first()[0] == 6        # post 4 was on time
    full = cloud.event_time_sliding_counts(spark, data)
    assert full.where("feel = 'joyful'").agg(F.sum("weight")).first()[0] == 12


def test_ingestion_survives_a_first_batch_of_rejects_and_keeps_each_once(spark, tmp_path):
    # The payloads are made up for this test.
    src, out, bad, chk = (str(tmp_path / n) for n in ("src", "out", "bad", "chk"))
    status = (
        '{"id": 7, "id_str": "7", "created_at": "Thu Feb 29 12:00:00 +0000 2024", "text": "chuffed", '
        '"lang": "en", "user": {"id": 1, "screen_name": "a"}, "coordinates": null}'
    )
    schema = "shard int, msg_offset bigint, received_at timestamp, payload string"
    for rows in ([(0, 1, at(1), "{broken"), (0, 1, at(2), "{broken")], [(0, 1, at(3), "{broken"), (0, 2, at(4), status)]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(src)
        DS.ingest_messages_stream(spark, src, out, bad, chk, available_now=True).awaitTermination()
    assert [r.post_id for r in DS.read_ingested(spark, out).collect()] == [7]
    assert [(r.shard, r.msg_offset) for r in DS.read_quarantine(spark, bad).collect()] == [(0, 1)]

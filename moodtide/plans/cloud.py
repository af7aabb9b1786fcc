"""The word cloud over posts: windowed counts per tick, hourly and daily
totals, and the sized, ranked snapshots built from them."""

from __future__ import annotations

import calendar
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.config import run_folder
from moodtide.functions.payload import cloud_payload
from moodtide.operators import counts as C
from moodtide.operators import report as R
from moodtide.operators.hourly_store import (
    merge_load,
    read_hourly_table,
    read_merged,
    write_hourly_table,
)
from moodtide.operators.trends import hour_over_hour, spikes
from moodtide.plans import inputs

HOUR_KEY = C.HOUR_KEY
CLOUD_COLUMNS = ["tick", "feel", "weight", "size", "rank"]

# The day and first hour the sliced report covers by default.
SLICE_YEAR, SLICE_MONTH, SLICE_DAY, SLICE_FROM_HOUR = 2024, 2, 29, 12


def cloud_from_mentions(mentions: DataFrame) -> DataFrame:
    """Per 10 s tick, every feeling seen so far with its 60 s weight (0 when
    idle), its 0-100 size and rank within the tick.

    Mentions are counted per (arrival batch, feeling) first, so every step
    after that first partially aggregated shuffle works on at most one row
    per tick and feeling.
    """
    batches = C.tumbling_counts(mentions, key=("feel",))
    weights = C.sliding_zero_filled(batches, key=("feel",))
    return R.cloud(weights.select("tick_s", "feel", "weight"), by=("tick_s",))


def _cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    return cloud_from_mentions(inputs.mentions(spark, data_dir))


def sentiment_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: per tick, each feeling's 60 s mention count, size and rank."""
    c = _cloud(spark, data_dir)
    return c.select(F.timestamp_seconds("tick_s").alias("tick"), "feel", "weight", "size", "rank")


def weight_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tick, the least and greatest feeling weight (zeros included)."""
    batches = C.tumbling_counts(inputs.mentions(spark, data_dir), key=("feel",))
    weights = C.sliding_zero_filled(batches, key=("feel",))
    return R.weight_range(weights, by=("tick",)).select(
        "tick", F.col("min_weight").cast("long"), F.col("max_weight").cast("long"), "n_feels"
    )


def snapshot_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tick, the word-cloud JSON payload in rank order."""
    c = _cloud(spark, data_dir)
    out = c.groupBy("tick_s").agg(cloud_payload(F.col("weight"), F.col("feel"), F.col("size")).alias("payload"))
    return out.select(F.timestamp_seconds("tick_s").alias("tick"), "payload")


def feeling_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks where a feeling's weight jumps far above its trailing mean."""
    return spikes(sentiment_cloud(spark, data_dir).select("tick", "feel", "weight"))


def tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per feeling and creation hour in each 10 s arrival batch."""
    t = C.tumbling_counts(inputs.mentions(spark, data_dir))
    return t.select("tick", "feel", *HOUR_KEY, "weight")


def sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per feeling and creation hour over 60 s windows every 10 s."""
    return C.sliding_counts(inputs.mentions(spark, data_dir)).select("tick", "feel", *HOUR_KEY, "weight")


def zero_filled_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding counts where every seen key has a row, 0 if idle, at every later tick."""
    batches = C.tumbling_counts(inputs.mentions(spark, data_dir))
    return C.sliding_zero_filled(batches, key=("feel", *HOUR_KEY)).select("tick", "feel", *HOUR_KEY, "weight")


def event_time_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 60 s counts per feeling, windowed on creation time."""
    m = inputs.mentions(spark, data_dir, keep=("created_at",))
    return C.sliding_counts(m, key=("feel",), time_col="created_at").select("tick", "feel", "weight")


def dominant_feelings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total mentions per feeling over all posts, sized 0-100 and ranked."""
    totals = R.feeling_totals(inputs.mentions(spark, data_dir).select("feel", F.lit(1).alias("weight")))
    return R.cloud(totals.select("feel", F.col("weight").cast("long").alias("weight"))).select("feel", "weight", "size", "rank")


def rank_shades(spark: SparkSession, data_dir: str) -> DataFrame:
    """A grey shade per feeling of the overall cloud, darkest for rank 1."""
    return R.rank_shades(dominant_feelings(spark, data_dir)).select("feel", "rank", "shade")


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.hourly_counts(inputs.mentions(spark, data_dir)).select("feel", *HOUR_KEY, "weight")


def hourly_feeling_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Mentions per feeling and creation hour, written as a day-partitioned
    table (under the checkpoint folder unless ``out`` is given) and read back."""
    path = out or run_folder(spark, "hourly_feeling_table")
    write_hourly_table(hourly_counts(spark, data_dir), path)
    return read_hourly_table(spark, path)


def time_slice(spark: SparkSession, data_dir: str, year: int = SLICE_YEAR, month: int = SLICE_MONTH,
               day: int = SLICE_DAY, from_hour: int = SLICE_FROM_HOUR) -> DataFrame:
    """Mentions per feeling and creation hour of one UTC day from ``from_hour``
    onward. Only posts created in that time are read."""
    midnight = datetime(year, month, day, tzinfo=timezone.utc)
    m = inputs.mentions(spark, data_dir, keep=("created_at",)).where(
        (F.col("created_at") >= F.lit(midnight + timedelta(hours=from_hour)))
        & (F.col("created_at") < F.lit(midnight + timedelta(days=1)))
    )
    return C.hourly_counts(m).select("feel", *HOUR_KEY, "weight")


def sliced_report(spark: SparkSession, data_dir: str, year: int = SLICE_YEAR, month: int = SLICE_MONTH,
                  day: int = SLICE_DAY, from_hour: int = SLICE_FROM_HOUR) -> DataFrame:
    """One scaled, ranked JSON snapshot of a time slice (``[]`` if empty)."""
    sliced = time_slice(spark, data_dir, year, month, day, from_hour)
    totals = R.scale_sizes(R.feeling_totals(sliced))
    return R.snapshot_json(totals)


def feeling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per UTC creation day and feeling."""
    m = inputs.mentions_by_day(spark, data_dir)
    return m.groupBy("day", "feel").agg(F.count(F.lit(1)).alias("weight"))


def daily_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """One word-cloud payload per UTC day."""
    sized = R.scale_sizes(feeling_totals(spark, data_dir), by=("day",))
    return R.snapshot_json(sized, by=("day",))


def scale_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each creation hour's feeling counts scaled to 0-100."""
    sized = R.scale_sizes(hourly_counts(spark, data_dir), by=HOUR_KEY)
    return sized.select(*HOUR_KEY, "feel", "weight", "size")


def feeling_hour_over_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-over-hour change of each feeling's mentions."""
    return hour_over_hour(hourly_counts(spark, data_dir))


# Posts whose arrival time is before this UTC instant form the first load
# of the merge example; the rest form the second.
MERGE_SPLIT = datetime(2024, 2, 29, 12, 0, 0, tzinfo=timezone.utc)


def hourly_table_merge(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build the hourly table from two loads of posts split by arrival time,
    merging each into the stored table, and read the merged table back."""
    path = out or run_folder(spark, "hourly_table_merge")
    m = inputs.mentions(spark, data_dir)
    split = F.timestamp_seconds(F.lit(calendar.timegm(MERGE_SPLIT.utctimetuple())))
    loads = [("before_split", m.where(F.col("arrival_time") < split)), ("after_split", m.where(F.col("arrival_time") >= split))]
    for load_id, part in loads:
        merge_load(C.hourly_counts(part), path, load_id)
    return read_merged(spark, path)

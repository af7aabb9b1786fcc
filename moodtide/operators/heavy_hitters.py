"""Approximate frequent items from Spark's mergeable frequent-items sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items that each task's sketch tracks. A count is off by at most a few times the
# row count divided by this, so 0.01% of the rows here.
TRACKED_ITEMS = 50_000


def approx_top_items(items: DataFrame, column: str, min_share: float, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """``item, est`` for every item whose estimated count is at least
    ``min_share`` of all rows. Null items are left out.

    Tasks send sketches of bounded size through the shuffle, whatever the
    vocabulary. At most ``1 / min_share`` items can reach the share, so the
    sketch is asked for as many and a few more.
    """
    known = items.where(F.col(column).isNotNull()).select(F.col(column).alias("item"))
    most = int(1.1 / min_share) + 1
    top = known.agg(
        F.expr(f"approx_top_k(item, {most}, {max(tracked, most)})").alias("top"), F.count("*").alias("n")
    )
    rows = top.select("n", F.explode("top").alias("t"))
    return rows.where(F.col("t.count") >= F.col("n") * min_share).select("t.item", F.col("t.count").alias("est"))

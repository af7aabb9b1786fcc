"""How an author's feeling moves from one post to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.operators.matching import brought_together, lexicon_for_join, tokenize

POST = ("author_id", "created_at", "post_id", "text")
RANGE_SECONDS = 60


def labelled_posts(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Each distinct post with a mention and the feeling it mentions most
    (ties by feeling). The posts are shuffled once, by all of their columns."""
    terms = tokenize(brought_together(posts.select(*POST), *POST).distinct(), keep=POST)
    counts = terms.join(lexicon_for_join(lexicon), "term").groupBy(*POST, "feel").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(*POST).agg(F.min_by("feel", F.struct(-F.col("n"), "feel")).alias("feel"))


def feeling_transitions(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``from_feel, to_feel, transitions, share`` over all pairs of an author's
    consecutive posts with a feeling, however far apart.

    Posts are ordered within an author's minute only. The last post of a
    minute is then followed by the first one of the author's next minute with
    posts. So the busiest author's posts are spread over as many groups as
    there are minutes, and no task sorts more than one row per minute of them.
    """
    minute = F.floor(F.unix_seconds("created_at") / RANGE_SECONDS)
    inside = Window.partitionBy("author_id", "minute").orderBy("created_at", "post_id", "text")
    ordered = labelled_posts(posts, lexicon).withColumn("minute", minute).select(
        "author_id", "minute", "feel", F.lead("feel").over(inside).alias("next"), F.first("feel").over(inside).alias("first")
    )
    following = F.lead("first").over(Window.partitionBy("author_id").orderBy("minute"))
    ends = ordered.where(F.col("next").isNull()).select("feel", following.alias("next"))
    pairs = ordered.select("feel", "next").unionByName(ends).where(F.col("next").isNotNull())
    counts = pairs.groupBy(F.col("feel").alias("from_feel"), F.col("next").alias("to_feel")).agg(
        F.count(F.lit(1)).alias("transitions")
    )
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_feel")))

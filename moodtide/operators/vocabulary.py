"""Words that the lexicon lacks, and the feelings they go together with."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.operators.matching import brought_together, lexicon_for_join, tokenize


def unlisted_term_feelings(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per term outside the lexicon and feeling found in the same post:
    ``term, feel, posts, term_posts, feel_posts, lift``.

    A post is a distinct ``post_id`` and holds what any of its rows holds.
    The texts are shuffled once, before they are split. Each post's terms and
    feelings are collected once and paired inside the post. A missing term or feeling in such a pair stands for "any", so one
    aggregation gives the counts of pairs, terms and feelings. It adds up
    inside every task first, so the commonest terms send one row per task.
    """
    found = tokenize(brought_together(posts.select("post_id", "text"), "post_id")).join(lexicon_for_join(lexicon), "term", "left")
    # Aggregates leave nulls out, so listed terms and missing feelings do not get in.
    held = found.groupBy("post_id").agg(
        F.collect_set(F.when(F.col("feel").isNull(), F.col("term"))).alias("terms"), F.collect_set("feel").alias("feels")
    )
    anything = F.array(F.lit(None).cast("string"))
    pairs = (
        held.select(F.concat("feels", anything).alias("feels"), F.explode(F.concat("terms", anything)).alias("term"))
        .select("term", F.explode("feels").alias("feel"))
        .where(F.col("term").isNotNull() | F.col("feel").isNotNull())
    )
    counts = pairs.groupBy("term", "feel").agg(F.count(F.lit(1)).alias("posts"))
    of_term = F.max(F.when(F.col("feel").isNull(), F.col("posts"))).over(Window.partitionBy("term"))
    per_term = counts.withColumn("term_posts", of_term)
    # At most one row per feeling.
    feels = per_term.where(F.col("term").isNull()).select("feel", F.col("posts").alias("feel_posts"))
    everything = posts.agg(F.count_distinct("post_id")).scalar()
    lift = (F.col("posts") / F.col("term_posts")) / (F.col("feel_posts") / everything)
    return per_term.where(F.col("term").isNotNull()).join(feels, "feel").select(
        "term", "feel", "posts", "term_posts", "feel_posts", lift.alias("lift")
    )

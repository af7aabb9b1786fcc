"""Predicting a feeling for posts from the words that the lexicon lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.config import checkpoint_root
from moodtide.operators.matching import brought_together, lexicon_for_join, tokenize

# Posts' worth of trust in the overall mix of feelings, against what a term's own posts show.
PRIOR_POSTS = 5.0
# A term with at least this share of all (post, term) pairs is common. There can be
# no more than 1 / COMMON_SHARE such terms, which bounds the table that is broadcast.
COMMON_SHARE = 1e-4


def posts_with_terms(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per post with a term outside the lexicon: ``post_id, known, terms``.

    A post is a distinct ``post_id`` with the terms of its distinct texts.
    ``known`` is the feeling it mentions most (ties by feeling), or null.
    """
    texts = brought_together(posts.select("post_id", "text"), "post_id").distinct()
    found = tokenize(texts).join(lexicon_for_join(lexicon), "term", "left")
    counts = found.groupBy("post_id", "feel").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set(F.when(F.col("feel").isNull(), F.col("term"))).alias("terms")
    )
    # Only the row without a feeling has terms.
    return counts.groupBy("post_id").agg(
        F.min_by("feel", F.when(F.col("feel").isNotNull(), F.struct(-F.col("n"), "feel"))).alias("known"),
        F.flatten(F.collect_list("terms")).alias("terms"),
    ).where(F.size("terms") > 0)


def predict_feelings(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The likeliest feeling of each post with a term outside the lexicon:
    ``post_id, feel, known``.

    This is naive Bayes over the posts whose feeling is known. A term speaks for a
    feeling by how much commoner the feeling is among the term's posts than
    among all; terms of few posts say little. A post's own counts are taken out
    before it is predicted, so no post is predicted from itself. Ties go to
    the smaller feeling. Without any known feeling there are no rows.

    Common terms are joined by broadcast where the posts are; all others are too rare
    to make a join's partition large. What those say is brought to their posts
    before any feeling is scored, so the scores themselves are never shuffled.
    """
    checkpoint_root(posts.sparkSession)
    held = posts_with_terms(posts, lexicon).checkpoint()
    pairs = held.select("post_id", "known", F.explode("terms").alias("term"))
    own = F.when(F.col("known") == F.col("feel"), 1).otherwise(0)

    # One row per feeling.
    feels = held.where(F.col("known").isNotNull()).groupBy(F.col("known").alias("feel")).agg(F.count(F.lit(1)).alias("of_feel"))
    feels = feels.checkpoint()
    labelled = feels.agg(F.sum("of_feel")).scalar()

    def prior() -> Column:
        """The feeling's share of all other posts; half a post is added so that none is 0."""
        others = labelled - F.when(F.col("known").isNotNull(), 1).otherwise(0)
        return (F.col("of_feel") - own + 0.5) / (others + 0.5)

    by_feel = pairs.groupBy("term", "known").agg(F.count(F.lit(1)).alias("n"))
    evidence = F.when(F.col("known").isNotNull(), F.struct(F.col("known").alias("feel"), "n"))
    terms = by_feel.groupBy("term").agg(F.sum("n").alias("pairs"), F.collect_list(evidence).alias("evidence")).checkpoint()
    is_common = F.col("pairs") >= terms.agg(F.sum("pairs")).scalar() * COMMON_SHARE
    common = F.broadcast(terms.where(is_common).select("term", "evidence"))
    rare = pairs.join(common, "term", "left_anti").join(terms.where(~is_common & (F.size("evidence") > 0)), "term")
    # A missing term stands for what comes with the row: a rare term's evidence or,
    # in the post's own row, every feeling without a number, which starts its score.
    nothing = F.array(F.lit(None).cast("string"))
    own_rows = held.select("post_id", "known", F.concat("terms", nothing).alias("terms"))
    rare_rows = rare.select("post_id", "known", nothing.alias("terms"), F.col("evidence").alias("rare"))
    rows = brought_together(own_rows.unionByName(rare_rows, allowMissingColumns=True), "post_id")
    every_feel = feels.agg(F.collect_list(F.struct("feel", F.lit(None).cast("bigint").alias("n")))).scalar()
    said = F.when(F.col("term").isNull(), F.coalesce("rare", every_feel)).otherwise(F.col("evidence"))
    spoken = rows.select("post_id", "known", "rare", F.explode("terms").alias("term")).join(common, "term", "left").select(
        "post_id", "known", F.inline(said)
    )
    # The factor that a term gives to every feeling alike is left out.
    support = F.log1p((F.col("n") - own) / (PRIOR_POSTS * prior()))
    score = F.when(F.col("n").isNull(), F.log(prior())).otherwise(support)
    scores = spoken.join(F.broadcast(feels), "feel").select("post_id", "known", "feel", score.alias("score"))
    summed = scores.groupBy("post_id", "known", "feel").agg(F.sum("score").alias("score"))
    # Rounding makes ties independent of the order in which the sum was made.
    best = F.min_by("feel", F.struct(-F.round("score", 9), "feel"))
    return summed.groupBy("post_id", "known").agg(best.alias("feel")).select("post_id", "feel", "known")

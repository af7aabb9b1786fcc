"""From post text to feeling mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.config import LEXICON_BROADCAST_LIMIT
from moodtide.functions.calendar import arrival_time, hour_key_columns
from moodtide.functions.text import lookup_term


# Posts that one task groups at a time.
POSTS_PER_TASK = 40_000


def brought_together(posts: DataFrame, *keys: str) -> DataFrame:
    """``posts`` with equal ``keys`` in one partition, so that later groupings by
    them need no further shuffle. The number of partitions follows the number
    of rows, so a task's share stays the same however many there are."""
    return posts.repartition(posts.count() // POSTS_PER_TASK + 1, *keys)


def tokenize(posts: DataFrame, keep: tuple[str, ...] = ("post_id",)) -> DataFrame:
    """One row per space-separated piece of each post's text.

    Text is split at every single space, so runs of spaces give empty
    pieces and tabs, newlines and punctuation stay inside a piece.  ``pos``
    is the 0-based piece index, ``term`` the lookup key (one '#' stripped,
    case folded).  Pieces whose term is empty are dropped; null text gives
    no rows.  ``keep`` names post columns carried along.
    """
    pieces = posts.select(*keep, F.posexplode(F.split("text", " ", -1)).alias("pos", "token"))
    terms = pieces.select(*keep, F.col("pos").cast("int").alias("pos"), "token", lookup_term(F.col("token")).alias("term"))
    return drop_empty_terms(terms)


def drop_empty_terms(terms: DataFrame) -> DataFrame:
    """Drop pieces whose lookup term is empty (an empty piece, or a lone '#')."""
    return terms.where(F.col("term") != "")


def lexicon_for_join(lexicon: DataFrame, limit: int = LEXICON_BROADCAST_LIMIT) -> DataFrame:
    """The resolved lexicon, marked for broadcast when its size is proven small.

    The count is one tiny job over the lexicon; above ``limit`` terms the
    lexicon is left to a shuffled join (sort-merge, or whatever adaptive
    execution picks at run time).
    """
    lex = lexicon.select("term", "feel")
    if lex.count() <= limit:
        return F.broadcast(lex)
    return lex


def match_terms(terms: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Inner equi-join of terms with the resolved lexicon: every occurrence
    of a known term becomes one mention carrying its single feeling."""
    return terms.join(lexicon_for_join(lexicon), "term", "inner")


def match_feelings(posts: DataFrame, lexicon: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feeling mentions of posts: ``post_id, pos, term, feel``, the UTC
    creation hour key and ``arrival_time``, plus any ``keep`` columns.

    Repeated post rows repeat their mentions; nothing is deduplicated.
    """
    # An arrival_time already on the posts is kept as it is, so a watermark
    # defined on it stays attached.
    if "arrival_time" in posts.columns:
        arrival = F.col("arrival_time")
    else:
        arrival = arrival_time(F.col("arrived_at"), F.col("created_at")).alias("arrival_time")
    base = posts.select("post_id", "text", *hour_key_columns(F.col("created_at")), arrival, *keep)
    carried = ("post_id", "year", "month", "day", "hour", "arrival_time", *keep)
    terms = tokenize(base, keep=carried)
    return match_terms(terms, lexicon).select(
        "post_id", "pos", "term", "feel", "year", "month", "day", "hour", "arrival_time", *keep
    )


def match_tokens(posts: DataFrame, lexicon: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Mentions that keep the raw ``token`` as typed: ``post_id, pos,
    token, term, feel`` plus ``keep`` columns."""
    terms = tokenize(posts.select("post_id", "text", *keep), keep=("post_id", *keep))
    return match_terms(terms, lexicon).select("post_id", "pos", "token", "term", "feel", *keep)

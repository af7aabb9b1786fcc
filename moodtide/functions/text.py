"""Term normalization: how a space-separated piece of a post becomes a
lexicon lookup key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_hashtag(c: Column) -> Column:
    """Remove exactly one leading '#': '#x' -> 'x', '##x' -> '#x'."""
    return F.when(c.startswith("#"), F.substring(c, 2, 2_147_483_647)).otherwise(c)


def fold_case(c: Column) -> Column:
    """Lowercase with Unicode default, locale-independent full rules
    (Spark's ``lower``: 'İ' becomes 'i̇', a word-final 'Σ' becomes 'ς')."""
    return F.lower(c)


def lookup_term(token: Column) -> Column:
    """The lexicon key of a token: one '#' stripped, then case-folded."""
    return fold_case(strip_hashtag(token))

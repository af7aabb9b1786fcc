"""Column-level helpers: every function takes and returns ``Column`` objects
built from ``pyspark.sql.functions``, so they stay inside whole-stage code
generation."""

from moodtide.functions.calendar import (
    arrival_time,
    epoch_micros,
    hour_key_columns,
    hour_start,
    tick_after,
    utc_date,
)
from moodtide.functions.text import fold_case, lookup_term, strip_hashtag

__all__ = [
    "arrival_time",
    "epoch_micros",
    "fold_case",
    "hour_key_columns",
    "hour_start",
    "lookup_term",
    "strip_hashtag",
    "tick_after",
    "utc_date",
]

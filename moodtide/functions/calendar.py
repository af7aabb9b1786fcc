"""Time arithmetic on epoch microseconds.

All calendar parts are derived from the instant itself, so results are UTC
whatever the session time zone is, and stay plain integer arithmetic that
code generation compiles tightly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.config import MICROS

_DAY = 86_400 * MICROS
_HOUR = 3_600 * MICROS


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def arrival_time(arrived_at: Column, created_at: Column) -> Column:
    """When a post reached the tracker; its creation time when unknown."""
    return F.coalesce(arrived_at, created_at)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _DAY).cast("int"))


def hour_key_columns(ts: Column) -> list[Column]:
    """year, month, day and hour (0-23) of an instant in UTC."""
    d = utc_date(ts)
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.pmod(F.floor(F.unix_micros(ts) / _HOUR), F.lit(24)).cast("int").alias("hour"),
    ]


def hour_start(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """The instant an hour key begins, as a TIMESTAMP."""
    days = F.unix_date(F.make_date(year, month, day)).cast("long")
    return F.timestamp_seconds(days * 86_400 + hour.cast("long") * 3_600)


def tick_after(ts: Column, tick_seconds: int) -> Column:
    """Epoch seconds of the first tick strictly after ``ts``: the exclusive
    end of the ``tick_seconds`` bucket holding it."""
    step = tick_seconds * MICROS
    return (F.floor(F.unix_micros(ts) / step) + 1) * tick_seconds


def calendar_parts(df: DataFrame, ts: str = "created_at", tz: str = "UTC") -> DataFrame:
    """Add year, month, day and hour of ``ts`` in time zone ``tz``.

    Parts come from epoch arithmetic on the instant; for a zone other than
    UTC the instant is first shifted by that zone's offset at that moment
    (``from_utc_timestamp`` works on the microseconds, whatever the
    session's zone), so the parts are the zone's wall-clock time.
    """
    col = F.col(ts) if tz == "UTC" else F.from_utc_timestamp(F.col(ts), tz)
    return df.select("*", *hour_key_columns(col))

"""Small tables built by the tests themselves; all posts and lexicon lines
here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from moodtide.sources.lexicon import LEXICON_LINES_SCHEMA
from moodtide.sources.posts import POSTS_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 2, 29, 23, 59, 0, tzinfo=UTC)

LEXICON = [
    "Chuffed,Proud",
    "gloomy,sad",
    "meh,bored",
    "sunny,joyful",
    "#sunny,tagged",
    "livid,furious",
    "",
    "down in the dumps,sad",
    "blue,sad",
    "Blue,calm",
    "déçu,sad",
]


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def post(pid, text, created, arrived=None, author=1, lang="en", geo=None):
    return (pid, author, created, arrived, text, lang, None, geo)


def write_tables(spark, folder: str, posts: list, lexicon: list[str] = LEXICON) -> str:
    spark.createDataFrame(posts, POSTS_SCHEMA).write.mode("overwrite").parquet(f"{folder}/posts.parquet")
    rows = [(i + 1, line) for i, line in enumerate(lexicon)]
    spark.createDataFrame(rows, LEXICON_LINES_SCHEMA).write.mode("overwrite").parquet(f"{folder}/lexicon_lines.parquet")
    return folder

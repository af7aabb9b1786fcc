"""Readers with fixed schemas for the tracker's inputs and stored tables."""

from moodtide.sources.feed import read_subscriber_feed
from moodtide.sources.lexicon import load_lexicon, parse_lexicon, read_lexicon, resolve_lexicon
from moodtide.sources.posts import POSTS_SCHEMA, posts_with_arrival, read_posts
from moodtide.sources.tables import check_schema, table_path
from moodtide.sources.weights import read_weight_log

__all__ = [
    "POSTS_SCHEMA",
    "check_schema",
    "load_lexicon",
    "parse_lexicon",
    "posts_with_arrival",
    "read_lexicon",
    "read_posts",
    "read_subscriber_feed",
    "read_weight_log",
    "resolve_lexicon",
    "table_path",
]

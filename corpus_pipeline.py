"""Preparing a document table for training: the stages in order.

Each stage takes the documents that the one before it kept. All but the last
return the columns of ``documents``; the last returns token ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.llm.bpe import load_codec, token_ids
from moodtide.llm.corpus import stored, table
from moodtide.llm.decontaminate import drop_contaminated, item_searches
from moodtide.llm.ngram_join import keep_one_per_group
from moodtide.llm.private import mask_private
from moodtide.llm.toxicity import drop_toxic, learn_toxicity


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out toxic documents."""
    return drop_toxic(docs, learn_toxicity(docs, table(spark, data_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group with nearly the same five-word n-grams."""
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that hold a benchmark item."""
    return drop_contaminated(docs, item_searches(table(spark, data_dir, "benchmark")))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return mask_private(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id`` and the text's token ids, for the vocabulary in TOKENIZER_DIR."""
    codec = load_codec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return docs.select("doc_id", token_ids(codec, F.col("text")).alias("token_ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each one's result written first."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs

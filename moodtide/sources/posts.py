"""Posts as they land: one row per delivered post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from moodtide.functions.calendar import arrival_time
from moodtide.sources.tables import read_checked

GEO_TYPE = StructType([StructField("lat", DoubleType()), StructField("lon", DoubleType())])

POSTS_SCHEMA = StructType(
    [
        StructField("post_id", LongType()),
        StructField("author_id", LongType()),
        StructField("created_at", TimestampType()),
        StructField("arrived_at", TimestampType()),
        StructField("text", StringType()),
        StructField("lang", StringType()),
        StructField("client_app", StringType()),
        StructField("geo", GEO_TYPE),
    ]
)


def posts_with_arrival(posts: DataFrame) -> DataFrame:
    """Add ``arrival_time``: arrived_at, or created_at when it is unknown."""
    return posts.withColumn("arrival_time", arrival_time(F.col("arrived_at"), F.col("created_at")))


def read_posts(spark: SparkSession, path: str, streaming: bool = False, max_files_per_trigger: int | None = None,
               format: str = "parquet") -> DataFrame:
    """Read posts with the fixed schema, unfiltered and not deduplicated.

    ``format`` is ``parquet`` or ``json`` (one post object per line, times
    as ISO-8601 text).  In batch, a Parquet table's stored schema is
    checked first and the job fails on a missing or retyped column; JSON
    is read with the explicit schema.  As a stream, files landing in
    ``path`` are read with the same explicit schema (a stream never infers
    one).
    """
    if streaming:
        reader = spark.readStream.schema(POSTS_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.format(format).load(path)
    if format == "json":
        return spark.read.schema(POSTS_SCHEMA).json(path)
    return read_checked(spark, path, POSTS_SCHEMA, "posts")

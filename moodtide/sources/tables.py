"""Locating tables in a data folder and checking what they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """A data folder holds one Parquet table per name: ``<dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Narrower integer types that a partition column may come back as, since its
# type is inferred from folder names.
_WIDENS_TO = {"bigint": {"tinyint", "smallint", "int"}, "int": {"tinyint", "smallint"}}


def check_schema(found: StructType, wanted: StructType, what: str, partitions: frozenset[str] = frozenset()) -> None:
    """Fail when a wanted column is missing or has another type. Only columns
    named in ``partitions`` may have a narrower integer type."""
    have = {f.name: f.dataType for f in found.fields}
    for field in wanted.fields:
        if field.name not in have:
            raise ValueError(f"{what}: column {field.name!r} is missing")
        narrower = have[field.name].simpleString() in _WIDENS_TO.get(field.dataType.simpleString(), set())
        if have[field.name] != field.dataType and not (narrower and field.name in partitions):
            raise ValueError(
                f"{what}: column {field.name!r} has type {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def read_checked(spark: SparkSession, path: str, schema: StructType, what: str) -> DataFrame:
    """Read a Parquet table, check its stored schema, and project it to
    ``schema`` (so later columns of the file are pruned from the scan)."""
    df = spark.read.parquet(path)
    partitions = frozenset()
    if any(f.name in df.columns and df.schema[f.name].dataType != f.dataType for f in schema):
        # Without partition discovery, only the files' own columns are left.
        partitions = frozenset(df.columns) - {*spark.read.option("recursiveFileLookup", True).parquet(path).columns}
    check_schema(df.schema, schema, what, partitions)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])

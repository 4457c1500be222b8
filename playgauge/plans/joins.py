"""Joins that tolerate hot keys, and small tables built from Python values."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 1_000_000


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df``, which has few rows per key.

    Adaptive query execution splits a skewed partition only if both sides read directly from a
    shuffle, which is not true of a table just aggregated by the join key. Adding a hash of the key
    to the join keys forces a shuffle on each side and gives the sort a cheap leading column.
    Spark still broadcasts a side that it measures to be small.
    """
    key_hash = xxhash64(*on)
    left = df.withColumn("_digest", key_hash)
    right = lookup_df.withColumn("_digest", key_hash)
    return left.join(right, ["_digest", *on], how).drop("_digest")


def create_local_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a local relation from Python tuples, so reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is at most ``MAX_BROADCAST_ROWS``."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df

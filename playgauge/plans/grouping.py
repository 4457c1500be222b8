"""Faster sort-based aggregations and windows on string keys.

Windows, and aggregates with string or array buffers, sort their input by key. The sort is fast only
when the eight-byte prefix of the first key column distinguishes rows, which is not the case for
month labels or package names. These helpers prepend a hash of the key without changing the groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import xxhash64


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(*aggregates)`` with a leading hash key for faster sorting."""
    return (
        df.groupBy(xxhash64(*keys).alias("_digest"), *keys)
        .agg(*aggregates)
        .drop("_digest")
    )


def window_by(*keys: str) -> WindowSpec:
    """Return ``Window.partitionBy(*keys)`` with a leading hash key for faster sorting."""
    return Window.partitionBy(xxhash64(*keys), *keys)

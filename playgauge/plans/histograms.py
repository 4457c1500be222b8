"""Exact order statistics from value counts.

App and user counts have low cardinality, since n distinct counts require about n * n / 2 records. A
group of a billion rows therefore has only a few thousand histogram bins, and only those are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from playgauge.plans.ranking import with_running_total


def histogram(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count the rows at (``weight``), ``below`` and ``above`` each non-null value per group."""
    cumulative_window = Window.partitionBy(*keys).orderBy(value)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        "running": F.sum("weight").over(cumulative_window),
        "total": F.sum("weight").over(group_window),
    }
    return _with_cumulative_bounds(_value_counts(rows, keys, value).withColumns(totals))


def wide_histogram(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute ``histogram`` for raw integer columns, which may have high cardinality."""
    counts = _value_counts(rows, keys, value)
    return _with_cumulative_bounds(
        with_running_total(counts, keys, value, col("weight"))
    )


def quantile(value: str, probability: float) -> Column:
    """Aggregate a histogram into an exact quantile, interpolating between adjacent ranks."""
    rank = probability * (col("below") + col("weight") + col("above") - 1)
    lower = F.max(when(col("below") <= floor(rank), col(value)))
    upper = F.max(when(col("below") <= ceil(rank), col(value)))
    fraction = probability * (F.sum("weight") - 1) % 1
    return lower + fraction * (upper - lower)


def _value_counts(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    non_null_rows = rows.filter(col(value).isNotNull())
    return non_null_rows.groupBy(*keys, value).agg(count("*").alias("weight"))


def _with_cumulative_bounds(counts: DataFrame) -> DataFrame:
    running_total = col("running")
    bounds = {
        "below": running_total - col("weight"),
        "above": col("total") - running_total,
    }
    return counts.withColumns(bounds).drop("running", "total")

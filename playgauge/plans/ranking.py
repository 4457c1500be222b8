"""Top-N selection, ranking and running totals that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from playgauge.plans.grouping import window_by
from playgauge.plans.scratch import ScratchDir

RANGE_BITS = 15


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so a skewed group is never shuffled
    in full to one partition. Null keys are treated as equal.
    """
    window = window_by(*keys).orderBy(*order_by)
    ranked = df.withColumn("place", row_number().over(window)).filter(col("place") <= n)
    return ranked.withColumn("place", col("place").cast("long"))


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row of each group in the given sort order."""
    return top_n_per_group(df, keys, order_by, 1).drop("place")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    weight: Column,
    range_bits: int = RANGE_BITS,
) -> DataFrame:
    """Add each group's cumulative (``running``) and overall (``total``) sum of ``weight``.

    Rows are ordered by ``order_col``, an integer that must be unique within the group. Weights are
    summed within ranges of ``2 ** range_bits`` values, and each range is offset by the sum of the
    preceding ranges, so no task sorts a whole group.
    """
    bucketed = df.withColumn("_range", shiftright(order_col, range_bits))
    range_keys = ["_range", *keys]
    group_window = Window.partitionBy(*keys)
    offsets = (
        bucketed.groupBy(*range_keys)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *range_keys,
            (
                F.sum("_weight").over(group_window.orderBy("_range")) - col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    running_total = col("_offset") + F.sum(weight).over(
        Window.partitionBy(*range_keys).orderBy(order_col)
    )
    return bucketed.join(offsets, range_keys).select(
        *df.columns, running_total.alias("running"), "total"
    )


def renumber_consecutively(
    df: DataFrame, keys: Sequence[str], column: str, range_bits: int = RANGE_BITS
) -> DataFrame:
    """Replace an integer column that is unique within each group with 1, 2, 3..., keeping order."""
    numbered = with_running_total(df, keys, column, lit(1), range_bits)
    return numbered.withColumn(column, col("running")).select(*df.columns)


def with_distributed_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    scratch: ScratchDir,
) -> DataFrame:
    """Add a 1-based row number within each group as ``rank``, using a distributed sort."""
    sorted_df = df.orderBy(*keys, *order_by).withColumn(
        "rank", monotonically_increasing_id()
    )
    return renumber_consecutively(scratch.save(sorted_df), keys, "rank")

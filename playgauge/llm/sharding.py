"""Range sharding along a Hilbert curve over several metadata columns.

Rows that are close on the curve are close in every dimension, so each shard has a small bounding
box and a filter on any of the columns can prune most shards. A plain sort only enables data
skipping on one column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    call_function,
    col,
    count,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from playgauge.files import escape_glob
from playgauge.llm.tasks import ship_package
from playgauge.plans.concurrency import run_concurrently
from playgauge.plans.joins import broadcast_if_small
from playgauge.plans.ranking import with_running_total
from playgauge.plans.scratch import ScratchDir, materialize

# monotonically_increasing_id stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates below ``2 ** bits`` (Skilling, 2004)."""
    axes = coordinates.T.astype(np.int64)
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
    # The interleaved bits are now the Gray code of the index.
    index = np.zeros(len(coordinates), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    weight_col: str | None = None,
    tiebreak_cols: Sequence[str] = (),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, a gapless 0-based row number within the shard.

    Each dimension is split by exact quantiles into at most ``2 ** bits`` buckets of similar row
    count; nulls go to the lowest bucket. Rows are sorted by curve index and ``tiebreak_cols``, then
    split into contiguous ranges. Each shard's total weight is within one row's weight of the mean;
    weights that are null or below 1 count as 1. Without ``weight_col``, row counts differ by at
    most one. Equal rows may land in different shards, so a frequent value cannot cause skew. Small
    inputs may leave some shards empty.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "sharding needs a shard or more, and from 1 to 63 bits in all dimensions"
        )
    spark = rows.sparkSession
    with ScratchDir(spark, "sharding") as scratch:
        bucket_jobs = [
            partial(_quantile_bucket, rows, name, bits, scratch) for name in dimensions
        ]
        indexed_df = rows.select(
            struct("*").alias("row"),
            _curve_index(spark, run_concurrently(spark, bucket_jobs), bits).alias(
                "curve_index"
            ),
            greatest(weight_col or lit(1), lit(1)).cast("long").alias("weight"),
            spark_partition_id().alias("origin"),
        )
        sort_cols = [
            "curve_index",
            *(col("row")[name] for name in tiebreak_cols),
            "origin",
        ]
        sorted_df = materialize(_sort_with_position(indexed_df, *sort_cols), "curve")
        ranges_df = materialize(
            _runs(sorted_df.select("position", "weight"), num_shards), "runs"
        )

    in_range = (_partition_id() == col("task")) & col("position").between(
        col("first"), col("last")
    )
    row = (
        col("row")
        .withField("curve_index", col("curve_index"))
        .withField("shard", col("shard"))
        .withField("slot", col("position") - col("first") + col("first_slot"))
    )
    sharded_df = sorted_df.join(
        broadcast_if_small(ranges_df, ranges_df.count()), in_range
    )
    return sharded_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, dimensions: Sequence[str], path: str) -> None:
    """Write ``assign_shards`` output to ``rows/shard=N/`` and min/max statistics to ``bounds/``."""
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    # A partitioned write of an empty DataFrame would leave no schema to read back.
    sorted_df.write.parquet(
        f"{path}/rows", partitionBy=None if sharded_df.isEmpty() else "shard"
    )
    min_max_aggs = (
        struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    )
    sharded_df.groupBy("shard").agg(*min_max_aggs).write.parquet(f"{path}/bounds")


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple]
) -> DataFrame:
    """Read the rows within inclusive per-column ``ranges``, pruning shards that do not overlap."""
    bounds_df = spark.read.parquet(escape_glob(f"{path}/bounds"))
    df = spark.read.parquet(escape_glob(f"{path}/rows"))
    for name, (low, high) in ranges.items():
        bounds_df = bounds_df.filter((col(name).high >= low) & (col(name).low <= high))
        df = df.filter(col(name).between(low, high))
    return df.filter(
        col("shard").isin([row.shard for row in bounds_df.select("shard").collect()])
    )


def _quantile_bucket(
    rows: DataFrame, name: str, bits: int, scratch: ScratchDir
) -> Column:
    """Return a row's bucket in one dimension, by binary search over the buckets' lower bounds."""
    histogram_df = rows.groupBy(col(name).alias("value")).agg(
        count("*").alias("weight")
    )
    sorted_df = scratch.save(
        _sort_with_position(histogram_df.filter(col("value").isNotNull()), "value")
    )
    buckets_df = (
        _split_by_weight(sorted_df, 1 << bits)
        .groupBy("part")
        .agg(F.min("value").alias("value"))
    )
    buckets = sorted(buckets_df.collect(), key=lambda bucket: bucket.part)
    value_type = histogram_df.schema["value"].dataType.simpleString()
    lower_bounds = lit([bucket.value for bucket in buckets]).cast(
        f"array<{value_type}>"
    )

    def search_step(index: Column, step: Column) -> Column:
        can_advance = get(lower_bounds, index + step - 1) <= col(name)
        return when(can_advance, index + step).otherwise(index)

    steps = lit([1 << level for level in reversed(range(bits + 1))])
    return lit([0, *(bucket.part for bucket in buckets)])[
        aggregate(steps, lit(0), search_step)
    ]


def _curve_index(
    spark: SparkSession, bucket_cols: Sequence[Column], bits: int
) -> Column:
    ship_package(spark)

    def compute_index(rows: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(rows.flatten().to_numpy().reshape(len(rows), -1), bits)
        )

    return arrow_udf(compute_index, "long")(array(*bucket_cols))


def _sort_with_position(rows: DataFrame, *sort_cols: Column | str) -> DataFrame:
    return rows.orderBy(*sort_cols).withColumn(
        "position", monotonically_increasing_id()
    )


def _partition_id() -> Column:
    return shiftright("position", _ROW_BITS)


def _split_by_weight(rows: DataFrame, num_parts: int) -> DataFrame:
    """Split rows by ``position`` into parts of equal ``weight``, assigning each by its midpoint."""
    cumulative_df = with_running_total(rows, [], "position", col("weight"))
    doubled_midpoint = (2 * col("running") - col("weight")).cast("decimal(20, 0)")
    part = call_function("div", doubled_midpoint * num_parts, 2 * col("total"))
    return cumulative_df.withColumn("part", part.cast("int"))


def _runs(rows: DataFrame, num_shards: int) -> DataFrame:
    """Return the contiguous position range and first slot of each (sort partition, shard) pair."""
    ranges_df = (
        _split_by_weight(rows, num_shards)
        .groupBy(_partition_id().alias("task"), col("part").alias("shard"))
        .agg(F.min("position").alias("first"), F.max("position").alias("last"))
    )
    size = col("last") - col("first") + 1
    shard_window = Window.partitionBy("shard").orderBy("task")
    return ranges_df.withColumn("first_slot", F.sum(size).over(shard_window) - size)

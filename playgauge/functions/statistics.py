"""Statistical expressions shared by the demand and performance tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lit,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
    xxhash64,
)


def means_and_variances(aliases: Mapping[str, str], prefix: str = "") -> list[Column]:
    """Build mean (``<alias>_m``) and sample variance (``<alias>_v``) aggregates per column."""
    return [
        agg_func(column).alias(f"{prefix}{alias}_{suffix}")
        for column, alias in aliases.items()
        for suffix, agg_func in (("m", avg), ("v", var_samp))
    ]


@dataclass(frozen=True)
class IntegerSample:
    """Summary statistics of an integer sample: size, sum and sum of squares.

    The sums are exact, so subtracting a subsample loses no precision, and a constant
    sample has a variance of exactly zero.
    """

    size: Column
    total: Column
    squares: Column

    def without(self, subset: IntegerSample) -> IntegerSample:
        return IntegerSample(
            self.size - subset.size,
            self.total - subset.total,
            self.squares - subset.squares,
        )

    def mean(self) -> Column:
        return try_divide(self.total, self.size)

    def variance_of_mean(self) -> Column:
        """Return the squared standard error; null with fewer than two values."""
        size, total, squares = (
            value.cast("decimal(19,0)")
            for value in (self.size, self.total, self.squares)
        )
        n = self.size.cast("double")
        return try_divide(
            (size * squares - total * total).cast("double"), n * n * (n - 1)
        )


def welch_t(first: IntegerSample, second: IntegerSample) -> Column:
    """Compute Welch's t-statistic; null if a sample is too small or both have zero variance."""
    standard_error = sqrt(first.variance_of_mean() + second.variance_of_mean())
    return try_divide(first.mean() - second.mean(), standard_error)


def weighted_sum(weights: Mapping[str, float], intercept: float = 0.0) -> Column:
    """Return the weighted sum of the named columns plus ``intercept``."""
    terms = (col(name) * float(weight) for name, weight in weights.items())
    return sum(terms, lit(float(intercept)))


def deterministic_uniform(seed: int, *columns: str) -> Column:
    """Hash the seed and columns to a pseudorandom number in [0, 1).

    Unlike ``rand``, the result is stable across task retries.
    """
    return shiftrightunsigned(xxhash64(lit(str(seed)), *columns), 11) / 2**53


def max_by_with_tiebreak(value: str, by: str) -> Column:
    """Aggregate to the non-null value with the largest ``by``, breaking ties by smallest value."""
    sort_key = struct((-col(by)).alias("rank"), col(value).alias("value"))
    return F.min(when(col(value).isNotNull(), sort_key))["value"]

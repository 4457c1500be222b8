"""Forecast each game's monthly active users one month ahead."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    map_from_entries,
    map_keys,
    sqrt,
    struct,
    try_element_at,
)

from playgauge.models.linear import LinearModel
from playgauge.operators.audiences import compute_audience_sizes
from playgauge.plans.least_squares import RANK_TOLERANCE, compute_triangular_factor
from playgauge.plans.months import MonthIndex
from playgauge.plans.scratch import materialize

# Predictor name -> (source count column, lag in months).
_PREDICTORS = {
    "previous_num": ("active_num", 0),
    "active_lag_1": ("active_num", 1),
    "active_lag_2": ("active_num", 2),
    "cover_lag_0": ("cover_num", 0),
    "cover_lag_1": ("cover_num", 1),
}
_IRLS_ITERATIONS = 3
_MIN_RESIDUAL = 0.05


def mau_forecast(usage: DataFrame) -> DataFrame:
    """Forecast the last month from the earlier ones, alongside the previous and actual counts.

    Most games have too short or sparse a history for their own model, so all share one pooled
    autoregression on their recent active and installed users. Returns one row per game in the
    second-last month, or no rows if there are fewer than three months.
    """
    months = MonthIndex.of(usage)
    examples = materialize(build_forecast_examples(usage, months), "forecast")
    model = fit_forecast_model(examples.filter(col("month") < months.last - 1))
    forecast = F.round(greatest(model.predict(), lit(0.0)))
    return examples.filter(
        (col("month") == months.last - 1) & (col("month") > 0)
    ).select("pkgName", "previous_num", "actual_num", forecast.alias("forecast_num"))


def build_forecast_examples(usage: DataFrame, months: MonthIndex) -> DataFrame:
    """Build the predictors and next month's active count for each game and ``month`` with users."""
    map_entry = struct(months.position(), struct("active_num", "cover_num"))

    def get_lagged_count(count_col: str, lag: int) -> Column:
        # Earlier history is unknown, so clamp the lookup to the first month.
        month = greatest(col("month") - lag, lit(0))
        return coalesce(try_element_at("series", month)[count_col], lit(0))

    return (
        compute_audience_sizes(usage, "date")
        .groupBy("pkgName")
        .agg(map_from_entries(collect_list(map_entry)).alias("series"))
        .withColumn("month", explode(map_keys("series")))
        .withColumns(
            {name: get_lagged_count(*spec) for name, spec in _PREDICTORS.items()}
        )
        .withColumn("actual_num", get_lagged_count("active_num", -1))
        .drop("series")
    )


def fit_forecast_model(examples: DataFrame) -> LinearModel:
    """Approximate a least absolute deviations fit by iteratively reweighted least squares (IRLS).

    Minimizing absolute error keeps the most popular games from dominating the fit.
    """
    variance = 1 + col("cover_lag_0")
    for _ in range(1 + _IRLS_ITERATIONS):
        columns = [col(name) / sqrt(variance) for name in [*_PREDICTORS, "actual_num"]]
        r = compute_triangular_factor(examples, columns).r
        coefficients = np.linalg.lstsq(r[:, :-1], r[:, -1], rcond=RANK_TOLERANCE)[0]
        model = LinearModel(dict(zip(_PREDICTORS, coefficients.tolist())))
        variance = greatest(
            F.abs(col("actual_num") - model.predict()), lit(_MIN_RESIDUAL)
        )
    return model

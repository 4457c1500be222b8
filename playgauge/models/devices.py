"""Detect anomalous user ids, such as shared ids and test devices, and exclude them from demand."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from playgauge.functions.usage import is_game, all_not_null
from playgauge.operators.demand import category_demand
from playgauge.operators.profiles import build_gamer_profiles
from playgauge.plans.gathering import reduce_by_user
from playgauge.plans.scratch import materialize

# Smooth the rates with this many ordinary apps as a pseudo-count, so that an id with very few
# records is not flagged by chance.
_PRIOR_APPS = 20
# Floor on a signal's estimated standard deviation, for panels in which nearly all ids are alike.
_MIN_SPREAD = 0.05
_UPPER_QUANTILE = 0.9


def unusual_devices(usage: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Compute an anomaly score for every user id.

    A test device has far too many apps or games, or unusually high app turnover. An id shared by
    many phones also has duplicate app records and conflicting activity flags. Each signal becomes
    a robust z-score: standard deviations above the median id, clipped at zero. The standard
    deviation is estimated from quantiles so that outliers cannot mask themselves by inflating it.

    ``score`` is the L2 norm of these z-scores, ``main_signal`` names the largest, and
    ``is_unusual`` is true if the score is at least ``threshold``.
    """
    devices = materialize(reduce_by_user(usage, _build_device_profiles), "devices")
    signals = _build_anomaly_signals()
    quantiles = devices.select(
        *(
            percentile_approx(signal, [0.5, _UPPER_QUANTILE])
            for signal in signals.values()
        )
    ).first()
    z_scores = {
        name: _upper_tail_score(signal, *(signal_quantiles or (0.0, 0.0)))
        for (name, signal), signal_quantiles in zip(signals.items(), quantiles)
    }
    score = sqrt(sum(z * z for z in z_scores.values()))
    top_signal = greatest(
        *(
            struct(z.alias("excess"), lit(name).alias("name"))
            for name, z in z_scores.items()
        )
    )
    return devices.select(
        "tdid",
        "month_num",
        "row_num",
        "package_num",
        (col("app_months") / col("month_num")).alias("apps_per_month"),
        (col("game_months") / col("month_num")).alias("games_per_month"),
        score.alias("score"),
        when(score > 0, top_signal["name"]).alias("main_signal"),
        (score >= threshold).alias("is_unusual"),
    )


def screened_category_demand(usage: DataFrame) -> DataFrame:
    """Compute ``category_demand`` without anomalous ids, since one can dominate a variance."""
    anomalies = unusual_devices(usage).filter("is_unusual")
    return category_demand(
        usage, build_gamer_profiles(usage).join(anomalies, "tdid", "left_anti")
    )


def _build_device_profiles(usage: DataFrame) -> DataFrame:
    records = usage.filter(all_not_null("tdid"))
    record_counts = records.groupBy("tdid").agg(
        count_distinct("date").alias("month_num"), count("*").alias("row_num")
    )
    app_counts = _count_apps(records.filter(all_not_null("pkgName")))
    return record_counts.join(app_counts, "tdid", "left").fillna(0)


def _count_apps(records: DataFrame) -> DataFrame:
    return (
        records.groupBy("tdid", "pkgName", "date")
        .agg(
            (count("*") - 1).alias("repeats"),
            bool_or(is_game()).alias("is_game"),
            (F.min("is_active") != F.max("is_active")).alias("conflict"),
        )
        .groupBy("tdid")
        .agg(
            count_distinct("pkgName").alias("package_num"),
            count("*").alias("app_months"),
            count_if("is_game").alias("game_months"),
            F.sum("repeats").alias("repeats"),
            count_if("conflict").alias("conflicts"),
        )
    )


def _build_anomaly_signals() -> dict[str, Column]:
    months = col("month_num")
    app_months = col("app_months")
    packages = col("package_num")
    return {
        "many_apps": log1p(app_months / months),
        "many_games": log1p(col("game_months") / months),
        "fast_turnover": log(
            (packages + _PRIOR_APPS) / (app_months / months + _PRIOR_APPS)
        ),
        "repeated_records": log1p(col("repeats") / (app_months + _PRIOR_APPS)),
        "conflicting_flags": col("conflicts") / (app_months + _PRIOR_APPS),
    }


def _upper_tail_score(signal: Column, median: float, upper_quantile: float) -> Column:
    stddev = max(
        (upper_quantile - median) / NormalDist().inv_cdf(_UPPER_QUANTILE), _MIN_SPREAD
    )
    return greatest((signal - median) / stddev, lit(0.0))

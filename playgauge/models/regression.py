"""Regressions of a game's active rate on game-level and category-level demand features."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, lit, log

from playgauge.functions.usage import all_not_null
from playgauge.operators.demand import GAME_DEMAND_COLUMNS, category_demand, game_demand
from playgauge.operators.performance import game_mau
from playgauge.plans.joins import create_local_table, skew_safe_join
from playgauge.plans.least_squares import (
    RANK_TOLERANCE,
    TriangularFactor,
    column_scales,
    has_full_column_rank,
    compute_triangular_factor,
)
from playgauge.plans.months import MonthIndex
from playgauge.plans.scratch import ScratchDir
from playgauge.schema import CATEGORY_KEYS, GAME_KEYS, LISTING_KEYS

CATEGORY_TERMS = ("rgame_m", "rgame_v", "type_ratio_m", "type_ratio_v")


def performance_regression(usage: DataFrame) -> DataFrame:
    """Fit OLS of ln(mau) on the twelve game demand columns, with classical standard errors.

    Returns no rows if there are too few observations, mau is constant or the design matrix is
    rank deficient.
    """
    observations = _build_observations(
        usage, game_demand(usage), GAME_KEYS, GAME_DEMAND_COLUMNS
    )
    factor = compute_triangular_factor(
        observations, [lit(1), *GAME_DEMAND_COLUMNS, "log_mau"]
    )
    schema = "term string, estimate double, std_error double, obs_num bigint, r_squared double"
    rows = _fit_least_squares(factor, ["intercept", *GAME_DEMAND_COLUMNS])
    return create_local_table(usage.sparkSession, rows, schema)


def performance_fixed_effects(usage: DataFrame) -> DataFrame:
    """Fit OLS of ln(mau) on ``CATEGORY_TERMS``, with listing and month fixed effects.

    The many listing effects are absorbed by demeaning within each listing. The few month effects
    remain as dummy columns, so the fit is exact for an unbalanced panel without iterating. Returns
    no rows if the four coefficients are not identifiable.
    """
    with ScratchDir(usage.sparkSession, "fixed-effects") as scratch:
        observations = scratch.save(
            _build_observations(
                usage, category_demand(usage), CATEGORY_KEYS, CATEGORY_TERMS
            )
        )
        months = MonthIndex.of(observations)
        listing_count = observations.select("type_code", "pkgName").distinct().count()
        columns = [
            *((col("date") == label).cast("double") for label in months.labels),
            *map(col, [*CATEGORY_TERMS, "log_mau"]),
        ]
        window = Window.partitionBy("pkgName", "type_code")
        factor = compute_triangular_factor(
            observations, [x - avg(x).over(window) for x in columns]
        )

    month_dummies, variables = np.hsplit(factor.r, [len(months)])
    variables = (
        variables
        - month_dummies
        @ np.linalg.lstsq(month_dummies, variables, rcond=RANK_TOLERANCE)[0]
    )
    predictors = variables[:, :-1]
    target = variables[:, -1]
    rows = []
    if has_full_column_rank(predictors, column_scales(factor)[len(months) : -1]):
        estimates = np.linalg.lstsq(predictors, target)[0]
        counts = (factor.row_count, listing_count, len(months))
        rows = [
            (term, estimate, *counts)
            for term, estimate in zip(CATEGORY_TERMS, estimates)
        ]
    schema = "term string, estimate double, obs_num bigint, unit_num bigint, month_num bigint"
    return create_local_table(usage.sparkSession, rows, schema)


def _build_observations(
    usage: DataFrame, demand: DataFrame, join_keys: Sequence[str], terms: Sequence[str]
) -> DataFrame:
    """Return one row per listing and month that has active users and no null ``terms``."""
    joined = skew_safe_join(
        game_mau(usage).filter(col("mau") > 0),
        demand.filter(all_not_null(*terms)),
        join_keys,
    )
    return joined.select(*LISTING_KEYS, *terms, log("mau").alias("log_mau"))


def _fit_least_squares(factor: TriangularFactor, terms: Sequence[str]) -> list[tuple]:
    """Regress the last column on the others. The first column must be the intercept."""
    r = factor.r
    scales = column_scales(factor)
    residual_dof = factor.row_count - len(terms)
    predictors, target = r[:-1, :-1], r[:-1, -1]
    target_varies = has_full_column_rank(r[1:, -1:], scales[-1:])
    if (
        residual_dof <= 0
        or not target_varies
        or not has_full_column_rank(predictors, scales[:-1])
    ):
        return []
    inverse = np.linalg.inv(predictors)
    ss_residual = r[-1, -1] ** 2
    ss_total = np.sum(r[1:, -1] ** 2)
    std_errors = np.sqrt(ss_residual / residual_dof) * np.linalg.norm(inverse, axis=1)
    return [
        (term, estimate, std_error, factor.row_count, 1 - ss_residual / ss_total)
        for term, estimate, std_error in zip(terms, inverse @ target, std_errors)
    ]

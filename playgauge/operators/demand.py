"""Demand metrics: app portfolio statistics for the users of each game and category.

Features are computed once per user and then joined to the audiences. A user belongs to the
audience of every game and category on any of their records (not just each app's first record),
provided the user has features. Variances are sample variances, and nulls are ignored per feature.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    var_pop,
    when,
)

from playgauge.functions.statistics import IntegerSample, means_and_variances, welch_t
from playgauge.functions.usage import category_key, all_not_null
from playgauge.operators import profiles
from playgauge.operators.audiences import (
    get_category_players,
    preaggregate_usage,
    game_audience,
    holdings,
    get_listing_labels,
)
from playgauge.operators.performance import game_performance
from playgauge.operators.profiles import FEATURES
from playgauge.plans.concurrency import run_concurrently
from playgauge.plans.histograms import histogram, quantile
from playgauge.plans.joins import skew_safe_join
from playgauge.plans.scratch import materialize
from playgauge.schema import CATEGORY_KEYS, GAME_KEYS, LISTING_KEYS, USER_KEYS

# Maps each user feature to the base name of its columns in the demand tables.
FEATURE_STEMS = {
    "app_num": "app",
    "app_type_num": "apptype",
    "game_type_num": "gtype",
    "game_num": "game",
    "ratio_game": "rgame",
    "ratio_game_type": "rgtype",
}
SHARE_STEM = {"type_ratio": "type_ratio"}
GAME_DEMAND_COLUMNS = tuple(
    f"g_{stem}_{stat}" for stem in FEATURE_STEMS.values() for stat in "mv"
)
PROFILE_COLUMNS = tuple(name.removeprefix("g_") for name in GAME_DEMAND_COLUMNS)
SHARE_COLUMNS = ("type_ratio_m", "type_ratio_v")
CATEGORY_DEMAND_COLUMNS = PROFILE_COLUMNS + SHARE_COLUMNS
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# Correlations within this tolerance of zero are treated as floating-point error.
_CORRELATION_TOLERANCE = 1e-9


def get_category_members(
    usage: DataFrame, gamers: DataFrame | None = None
) -> DataFrame:
    """Return ``played``, the features and ``type_ratio`` per month, game category and user.

    ``type_ratio`` is the category's share of the user's games. It is null, not 0, if none of the
    user's apps has its first record in the category. Throughout this module, ``gamers`` accepts a
    materialized ``build_gamer_profiles(usage)`` so that several outputs can reuse it.
    """
    share = try_divide(try_element_at("game_mix", category_key()), "game_num")
    return skew_safe_join(
        get_category_players(usage), _resolve_gamer_profiles(usage, gamers), USER_KEYS
    ).select(*CATEGORY_KEYS, "tdid", "played", *FEATURES, share.alias("type_ratio"))


def category_demand(usage: DataFrame, gamers: DataFrame | None = None) -> DataFrame:
    """Compute the mean and variance of the six features and ``type_ratio`` per category."""
    return (
        get_category_members(usage, gamers)
        .groupBy(*CATEGORY_KEYS)
        .agg(*means_and_variances(FEATURE_STEMS | SHARE_STEM))
        .select("type_code", *CATEGORY_DEMAND_COLUMNS, "date")
    )


def category_profile_stats(usage: DataFrame) -> DataFrame:
    """Compute the mean and variance of the six user features per month and game category."""
    return category_demand(usage).drop(*SHARE_COLUMNS)


def category_share_stats(usage: DataFrame) -> DataFrame:
    """Compute the monthly mean and variance of each category's share of its users' games."""
    return (
        profiles.with_category_shares(profiles.count_games_by_category(usage))
        .groupBy(*CATEGORY_KEYS)
        .agg(*means_and_variances(SHARE_STEM))
        .select("type_code", *SHARE_COLUMNS, "date")
    )


def game_demand(usage: DataFrame, gamers: DataFrame | None = None) -> DataFrame:
    """Compute the mean and variance of the six user features per month and game.

    A user who has a package under two game codes is counted twice.
    """
    stats = _compute_audience_stats(
        game_audience(usage), _resolve_gamer_profiles(usage, gamers)
    )
    return stats.select("pkgName", *GAME_DEMAND_COLUMNS, "date")


def game_demand_distinct_users(usage: DataFrame) -> DataFrame:
    """Compute ``game_demand`` with users deduplicated per game, and add the distinct user count."""
    audience = game_audience(usage, distinct_users=True)
    stats = _compute_audience_stats(audience, profiles.user_demand_features(usage))
    return stats.select("pkgName", "audience_num", *GAME_DEMAND_COLUMNS, "date")


def game_month_panel(usage: DataFrame) -> DataFrame:
    """Join each performance row with its category label, game demand and category demand.

    The input is scanned twice: once for the user profiles, and once for a pre-aggregated table
    that feeds everything else.
    """
    tasks = [
        partial(materialize, profiles.build_gamer_profiles(usage), "gamers"),
        partial(materialize, preaggregate_usage(usage, "type"), "games"),
    ]
    gamers, game_usage = run_concurrently(usage.sparkSession, tasks)
    performance = game_performance(game_usage)
    panel = performance.join(get_listing_labels(game_usage), list(LISTING_KEYS), "left")
    panel = panel.join(game_demand(game_usage, gamers), list(GAME_KEYS), "left")
    panel = skew_safe_join(
        panel, category_demand(game_usage, gamers), CATEGORY_KEYS, "left"
    )
    return panel.select(
        *performance.columns, "type", *GAME_DEMAND_COLUMNS, *CATEGORY_DEMAND_COLUMNS
    )


def active_user_demand(usage: DataFrame) -> DataFrame:
    """Compute category demand separately for each category's active and inactive users."""
    return (
        get_category_members(usage)
        .groupBy(*CATEGORY_KEYS, "played")
        .agg(count("*").alias("audience_num"), *means_and_variances(FEATURE_STEMS))
    )


def game_demand_gap(usage: DataFrame) -> DataFrame:
    """Compare the game counts of a game's users and the rest of its category (Welch's t-test).

    The out-group sums are the category's sums minus the game's, which avoids enumerating the
    other users for each game.
    """
    gamers = profiles.user_game_profile(usage)

    def aggregate_sample(
        audience: DataFrame, keys: tuple[str, ...], name: str
    ) -> DataFrame:
        game_count = col("game_num")
        sample = struct(
            count("*").alias("size"),
            F.sum(game_count).alias("total"),
            F.sum(game_count * game_count).alias("squares"),
        )
        return (
            skew_safe_join(audience, gamers, USER_KEYS)
            .groupBy(*keys)
            .agg(sample.alias(name))
        )

    in_group, category_sample = (
        IntegerSample(col(f"{name}.size"), col(f"{name}.total"), col(f"{name}.squares"))
        for name in ("inside", "category")
    )
    out_group = category_sample.without(in_group)
    return skew_safe_join(
        aggregate_sample(holdings(usage, *CATEGORY_KEYS), LISTING_KEYS, "inside"),
        aggregate_sample(get_category_players(usage), CATEGORY_KEYS, "category"),
        CATEGORY_KEYS,
    ).select(
        *LISTING_KEYS,
        in_group.size.alias("in_num"),
        out_group.size.alias("out_num"),
        in_group.mean().alias("in_mean"),
        out_group.mean().alias("out_mean"),
        welch_t(in_group, out_group).alias("t_value"),
    )


def demand_quantiles(usage: DataFrame) -> DataFrame:
    """Compute exact quantiles of the six features per month and category (robust to outliers)."""
    values = get_category_members(usage).unpivot(
        list(CATEGORY_KEYS), list(FEATURES), "feature", "value"
    )
    keys = [*CATEGORY_KEYS, "feature"]
    return (
        histogram(values, keys, "value")
        .groupBy(*keys)
        .agg(
            F.sum("weight").alias("value_num"),
            *(quantile("value", prob).alias(name) for name, prob in QUANTILES.items()),
        )
    )


def demand_correlations(usage: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per month and feature pair; null if either is constant."""
    pairs = [
        struct(
            lit(a).alias("feature_a"),
            lit(b).alias("feature_b"),
            when(all_not_null(b), col(a)).cast("double").alias("x"),
            when(all_not_null(a), col(b)).cast("double").alias("y"),
        )
        for a, b in combinations(sorted(FEATURES), 2)
    ]
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = try_divide(covar_pop("x", "y"), sqrt(var_pop("x") * var_pop("y")))
    correlation = when(F.abs(pearson) <= _CORRELATION_TOLERANCE, 0.0).otherwise(pearson)
    return (
        profiles.user_demand_features(usage)
        .select("date", inline(array(*pairs)))
        .groupBy("date", "feature_a", "feature_b")
        .agg(
            count("x").alias("pair_num"),
            when(both_vary, correlation).alias("correlation"),
        )
    )


def _resolve_gamer_profiles(usage: DataFrame, gamers: DataFrame | None) -> DataFrame:
    return profiles.build_gamer_profiles(usage) if gamers is None else gamers


def _compute_audience_stats(audience: DataFrame, features: DataFrame) -> DataFrame:
    return (
        skew_safe_join(audience.filter(all_not_null("pkgName")), features, USER_KEYS)
        .groupBy(*GAME_KEYS)
        .agg(
            count("*").alias("audience_num"), *means_and_variances(FEATURE_STEMS, "g_")
        )
    )

"""Sketch- and sample-based estimates, for when exact results are too expensive or unavailable."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    call_function,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from playgauge.functions.statistics import deterministic_uniform
from playgauge.functions.usage import any_active, is_game, all_not_null
from playgauge.operators.audiences import game_rows, holdings
from playgauge.operators.demand import get_category_members
from playgauge.operators.performance import PERFORMANCE_COLUMNS, with_month_totals
from playgauge.operators.profiles import user_game_profile
from playgauge.plans.grouping import aggregate_by
from playgauge.plans.joins import skew_safe_join
from playgauge.plans.months import MonthIndex
from playgauge.plans.pairs import generate_pairs_within_groups
from playgauge.plans.ranking import top_n_per_group
from playgauge.plans.scratch import materialize
from playgauge.schema import CATEGORY_KEYS, GAME_KEYS, LISTING_KEYS, USER_KEYS

# HyperLogLog with 2**13 registers: at most 8 KB, about 1% error, nearly exact for small sets.
_HLL_LG_CONFIG_K = 13


def approx_game_performance(usage: DataFrame) -> DataFrame:
    """Estimate the performance table with HyperLogLog, shuffling sketches instead of user ids."""
    active_estimate = hll_sketch_estimate(_user_sketch(col("is_active")))
    counts = aggregate_by(
        game_rows(usage, "pkgName"),
        LISTING_KEYS,
        when(any_active(), active_estimate).alias("active_num"),
        hll_sketch_estimate(_user_sketch()).alias("cover_num"),
    )
    panel = usage.groupBy("date").agg(
        hll_sketch_estimate(_user_sketch()).alias("user_num")
    )
    return (
        with_month_totals(counts, panel)
        .withColumn("cover_num", least("cover_num", "user_num"))
        .withColumn(
            "active_num",
            when(all_not_null("active_num"), least("active_num", "cover_num")),
        )
        .withColumn("mau", try_divide("active_num", "user_num"))
        .withColumn("coverage", try_divide("cover_num", "user_num"))
        .select(*PERFORMANCE_COLUMNS)
    )


def category_sketches(usage: DataFrame) -> DataFrame:
    """Build mergeable HLL sketches of ``users`` and ``players`` per month and game category.

    Non-game records and records without a user id are grouped under a null code with empty
    sketches, so every month has at least one row.
    """
    is_eligible = is_game() & all_not_null("tdid")
    return usage.groupBy(
        "date", when(is_eligible, col("type_code")).alias("type_code")
    ).agg(
        _user_sketch(is_eligible).alias("users"),
        _user_sketch(is_eligible & col("is_active")).alias("players"),
    )


def estimate_cumulative_reach(sketches: DataFrame) -> DataFrame:
    """Estimate cumulative distinct users per month and category from ``category_sketches``."""
    months = MonthIndex.of(sketches)
    return (
        sketches.filter(all_not_null("type_code"))
        .withColumn("month", explode(sequence(months.position(), lit(months.last))))
        .groupBy(months.label("month").alias("date"), "type_code")
        .agg(
            hll_sketch_estimate(hll_union_agg("users")).alias("cover_num"),
            hll_sketch_estimate(hll_union_agg("players")).alias("active_num"),
        )
    )


def approx_game_demand_quantiles(usage: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50 and p90 of games per user for each game, with rank error 1/``accuracy``."""
    quantiles = percentile_approx("game_num", [0.5, 0.9], accuracy)
    return aggregate_by(
        skew_safe_join(holdings(usage, "date"), user_game_profile(usage), USER_KEYS),
        GAME_KEYS,
        count("*").alias("audience_num"),
        quantiles[0].alias("p50"),
        quantiles[1].alias("p90"),
    )


def approx_audience_overlap(
    usage: DataFrame,
    min_jaccard: float = 0.2,
    min_audience: int = 5,
    sketch_size: int = 256,
) -> DataFrame:
    """Find game pairs with high estimated Jaccard similarity, without comparing all pairs.

    Only the candidate pairs that ``find_overlap_candidates`` selects from the output of
    ``build_audience_sketches`` are scored. Audiences that fit in their sketch are compared exactly.
    """
    sketches = materialize(
        build_audience_sketches(usage, min_audience, sketch_size), "sketches"
    )
    # A sketch contains every user whose hash is at or below its threshold (``horizon``).
    # A complete sketch holds the whole audience, so no threshold applies.
    sketch = struct(
        (col("users") == F.size("lots")).alias("complete"),
        array_max("lots").alias("horizon"),
        (col("users") / F.size("lots")).alias("users_per_sample"),
        "users",
        "lots",
    )
    pairs = find_overlap_candidates(sketches)
    for side in ("a", "b"):
        side_sketches = sketches.select(
            col("pkgName").alias(f"pkg_{side}"), sketch.alias(side)
        )
        pairs = skew_safe_join(pairs, side_sketches, [f"pkg_{side}"])
    raw_estimate = (
        F.size(array_intersect("a.lots", "b.lots"))
        * least("a", "b")["users_per_sample"]
    )
    intersection = least(raw_estimate, "a.users", "b.users")
    jaccard = intersection / (col("a.users") + col("b.users") - intersection)
    return pairs.select("pkg_a", "pkg_b", jaccard.alias("jaccard")).filter(
        col("jaccard") >= min_jaccard
    )


def build_audience_sketches(
    usage: DataFrame, min_audience: int, sketch_size: int
) -> DataFrame:
    """Build a bottom-k sketch per game: its ``users`` count and smallest user hashes (``lots``).

    All games use the same hash function, so overlapping audiences have overlapping sketches.
    """
    user_hashes = holdings(usage).select("pkgName", xxhash64("tdid").alias("lot"))
    audience_sizes = user_hashes.groupBy("pkgName").agg(count("*").alias("users"))
    return (
        top_n_per_group(user_hashes, ["pkgName"], ["lot"], sketch_size)
        .groupBy("pkgName")
        .agg(collect_list("lot").alias("lots"))
        .join(audience_sizes.filter(col("users") >= min_audience), "pkgName")
    )


def find_overlap_candidates(sketches: DataFrame, num_bands: int = 128) -> DataFrame:
    """Return the game pairs that share a bucket in at least one MinHash LSH band.

    Each band rehashes the sampled users and derives a game's bucket key from its two smallest
    hashes. A pair with Jaccard similarity 0.3 shares a bucket with probability above 99.9%, or 98%
    if one sketch covers a much larger audience. A single shared user is never enough for a match,
    so an id that has nearly every game does not generate candidates on its own.
    """
    band_hashes = transform("lots", lambda user_hash: xxhash64("band", user_hash))
    buckets = materialize(
        sketches.filter(F.size("lots") > 1)
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .select(
            "pkgName", xxhash64(F.slice(sort_array(band_hashes), 1, 2)).alias("key")
        ),
        "bands",
    )
    bucket_sizes = (
        buckets.groupBy("key").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    pairs = generate_pairs_within_groups(
        skew_safe_join(buckets, bucket_sizes, ["key"]), ["key"], "pkgName"
    )
    return pairs.distinct().toDF("pkg_a", "pkg_b")


def approx_heavy_keys(usage: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: user ids and packages with at least ``min_share`` of a month's rows.

    A single pass builds a frequent-items sketch per month and column. Its error is below
    ``min_share / 5``, so no heavy hitter is missed and no value below ``min_share / 2`` is
    reported.
    """
    top_k = lit(int(2 / min_share))
    max_tracked = lit(int(20 / min_share))
    fields = ["tdid", "pkgName"]
    sketches = usage.groupBy("date").agg(
        count("*").alias("total_rows"),
        *(
            call_function("approx_top_k", col(field), top_k, max_tracked).alias(field)
            for field in fields
        ),
    )
    return (
        sketches.unpivot(["date", "total_rows"], fields, "field", "items")
        .select(
            "date", "field", inline("items").alias("key_value", "row_num"), "total_rows"
        )
        .filter(
            all_not_null("key_value")
            & (col("row_num") >= 0.75 * min_share * col("total_rows"))
        )
    )


def panel_sample(usage: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Sample a ``fraction`` of users deterministically by id hash, keeping all their records."""
    return usage.filter(
        all_not_null("tdid") & (deterministic_uniform(seed, "tdid") < fraction)
    )


def demand_bootstrap_errors(
    usage: DataFrame, num_resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Compute bootstrap standard errors of each category's mean and variance of ``ratio_game``.

    Sampling users with replacement is equivalent to drawing multinomial counts over their distinct
    values. The ratios are fractions of small integers and have low cardinality, so Spark first
    aggregates each category to a small histogram. This makes the resampling cost independent of
    the number of users.
    """
    histograms = (
        get_category_members(usage)
        .filter(all_not_null("ratio_game"))
        .groupBy(*CATEGORY_KEYS, col("ratio_game").alias("value"))
        .count()
    )

    def bootstrap_group(key: tuple, histogram: pd.DataFrame) -> pd.DataFrame:
        values, counts = histogram.sort_values("value")[["value", "count"]].to_numpy().T
        size = int(counts.sum())
        rng = np.random.default_rng([seed, *repr(key).encode()])
        samples = np.vstack(
            [counts, rng.multinomial(size, counts / size, num_resamples)]
        )
        means = (samples / size * values).sum(axis=1)
        variances = (samples * (values - means[:, None]) ** 2).sum(axis=1) / max(
            size - 1, 1
        )
        observed, *replicates = zip(means, variances)
        return pd.DataFrame(
            [(*key, size, *observed, *np.std(replicates, axis=0, ddof=1))]
        )

    schema = (
        "date string, type_code string, value_num bigint, rgame_m double, rgame_v double, "
        "mean_se double, variance_se double"
    )
    standard_errors = histograms.groupBy(*CATEGORY_KEYS).applyInPandas(
        bootstrap_group, schema
    )
    return standard_errors.filter(col("value_num") >= 2)


def _user_sketch(condition: Column | None = None) -> Column:
    """Return an HLL aggregate of non-null user ids, hashed because HLL skips empty strings."""
    is_eligible = (
        all_not_null("tdid") if condition is None else all_not_null("tdid") & condition
    )
    return hll_sketch_agg(when(is_eligible, xxhash64("tdid")), _HLL_LG_CONFIG_K)

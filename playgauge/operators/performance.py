"""Installed and active users per game, as counts and as shares of the panel.

``mau`` (monthly active rate) and ``coverage`` are shares of *all* users in the month, including
those without games. Users are counted with a two-stage aggregation, first per game and user and
then per game. This avoids skew: a popular game stays spread across all partitions until only its
partial counts remain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    try_divide,
    when,
)

from playgauge.functions.usage import all_not_null
from playgauge.operators.audiences import game_rows
from playgauge.schema import LISTING_KEYS

RATE_COLUMNS = ("active_num", "cover_num", "user_num", "mau", "coverage")
PERFORMANCE_COLUMNS = ("type_code", "pkgName", *RATE_COLUMNS, "date")


def panel_size(usage: DataFrame) -> DataFrame:
    """Count distinct users per month, the denominator of all rates."""
    counts = usage.groupBy("date").agg(count_distinct("tdid").alias("user_num"))
    return counts.select("user_num", "date")


def get_listing_users(usage: DataFrame) -> DataFrame:
    """Deduplicate game records to one row per month, category code, package and user.

    Null user ids are kept. A row is active if any of its source records is.
    """
    return (
        game_rows(usage, "pkgName")
        .groupBy(*LISTING_KEYS, "tdid")
        .agg(F.max("is_active").alias("is_active"))
    )


def count_users(users: DataFrame, keys: Sequence[str] = LISTING_KEYS) -> DataFrame:
    """Count active and total users per key, given one row per key and user.

    ``active_num`` is null if no row is active, and 0 if only rows with a null user id are.
    """
    return users.groupBy(*keys).agg(
        F.sum(when(col("is_active"), all_not_null("tdid").cast("long"))).alias(
            "active_num"
        ),
        count("tdid").alias("cover_num"),
    )


def with_month_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Join ``totals`` on ``date``. It has one row per month, so it is small enough to broadcast."""
    return df.join(broadcast(totals), "date")


def with_rates(counts: DataFrame, panel: DataFrame) -> DataFrame:
    """Add the month's ``user_num`` and both rates, which are null for a month without users."""
    return with_month_totals(counts, panel).withColumns(
        {
            "mau": try_divide("active_num", "user_num"),
            "coverage": try_divide("cover_num", "user_num"),
        }
    )


def game_performance(usage: DataFrame) -> DataFrame:
    """Compute the active rate and coverage per month, category code and package.

    A package with two codes has two rows, which are not additive; see ``performance_rollup``.
    """
    counts = count_users(get_listing_users(usage))
    return with_rates(counts, panel_size(usage)).select(*PERFORMANCE_COLUMNS)


def select_mau(performance: DataFrame) -> DataFrame:
    """Select the active-rate columns of a performance table, dropping games with no activity."""
    return performance.filter(all_not_null("active_num")).drop("cover_num", "coverage")


def select_coverage(performance: DataFrame) -> DataFrame:
    """Select the coverage columns of a performance table."""
    return performance.drop("active_num", "mau")


def game_mau(usage: DataFrame) -> DataFrame:
    """Compute active users and their share of the panel per month, category code and package."""
    counts = count_users(get_listing_users(usage.filter("is_active")))
    return select_mau(
        with_rates(counts, panel_size(usage)).select(*PERFORMANCE_COLUMNS)
    )


def game_coverage(usage: DataFrame) -> DataFrame:
    """Compute the install base and its share of the panel per month, category code and package."""
    return select_coverage(game_performance(usage))


def performance_rollup(usage: DataFrame) -> DataFrame:
    """Roll up performance by game, by category and overall, deduplicating users at each grain."""
    grouping_sets = [
        ["date", "tdid", "pkgName"],
        ["date", "tdid", "type_code"],
        ["date", "tdid"],
    ]
    users = (
        game_rows(usage, "pkgName")
        .groupingSets(grouping_sets, *LISTING_KEYS, "tdid")
        .agg(F.max("is_active").alias("is_active"))
    )
    grain = (
        when(all_not_null("pkgName"), "game")
        .when(all_not_null("type_code"), "category")
        .otherwise("all")
    )
    rates = with_rates(count_users(users), panel_size(usage))
    return rates.select(grain.alias("grain"), *PERFORMANCE_COLUMNS)

"""Game catalogs and the audiences of each game and category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from playgauge.functions.usage import any_active, is_game, all_not_null
from playgauge.plans.gathering import reduce_by_user
from playgauge.schema import LISTING_KEYS, USER_KEYS


def game_rows(usage: DataFrame, *required_cols: str) -> DataFrame:
    """Filter to records with a game category and non-null ``date`` and ``required_cols``."""
    return usage.filter(is_game() & all_not_null("date", *required_cols))


def preaggregate_usage(usage: DataFrame, *extra_cols: str) -> DataFrame:
    """Pre-aggregate usage for reuse across queries, preserving audience and performance results.

    Keeps one row per month, user, game category code, package and ``extra_cols``, with the maximum
    ``is_active``. A user's non-game apps collapse into one row per month.
    """
    game_cols = ["type_code", "pkgName", *extra_cols]
    masked_cols = (when(is_game(), col(name)).alias(name) for name in game_cols)
    return reduce_by_user(
        usage.select(*USER_KEYS, *masked_cols, "is_active"),
        lambda df: df.groupBy(*USER_KEYS, *game_cols).agg(
            F.max("is_active").alias("is_active")
        ),
    )


def select_catalog_rows(usage: DataFrame) -> DataFrame:
    """Select the catalog columns from each game record, without deduplicating."""
    return game_rows(usage, "pkgName").select(
        "type", "type_code", "pkgName", "appHash", "date"
    )


def game_catalog(usage: DataFrame) -> DataFrame:
    """Return the distinct packages and hashes in each game category, per month."""
    return select_catalog_rows(usage).distinct()


def get_listing_labels(usage: DataFrame) -> DataFrame:
    """Return the minimum ``type`` label per month, game category code and package."""
    labels = game_rows(usage, "pkgName").select(*LISTING_KEYS, "type").distinct()
    return labels.groupBy(*LISTING_KEYS).agg(F.min("type").alias("type"))


def category_audience(usage: DataFrame) -> DataFrame:
    """Return the distinct users with at least one game in each category, per month."""
    return game_rows(usage).select("type_code", "tdid", "date").distinct()


def game_activity(usage: DataFrame) -> DataFrame:
    """Return the distinct user, game, category and activity flag combinations per month."""
    return (
        game_rows(usage)
        .select("pkgName", "tdid", "type_code", "is_active", "date")
        .distinct()
    )


def game_audience(usage: DataFrame, distinct_users: bool = False) -> DataFrame:
    """Return each game's users per month.

    A user appears once per category code of the game, or only once if ``distinct_users`` is set.
    """
    columns = ["pkgName", "tdid", "date"]
    dedup_keys = columns if distinct_users else [*columns, "type_code"]
    audience = reduce_by_user(
        game_rows(usage), lambda df: df.select(*dedup_keys).distinct()
    )
    return audience.select(*columns)


def get_category_players(usage: DataFrame) -> DataFrame:
    """Return one row per month, user and game category, with ``played`` set if any was active."""
    return reduce_by_user(
        game_rows(usage, "tdid"),
        lambda df: df.groupBy(*USER_KEYS, "type_code").agg(
            any_active().alias("played")
        ),
    )


def holdings(usage: DataFrame, *group_cols: str) -> DataFrame:
    """Return one row per ``group_cols``, non-null user and game, with an ``active`` flag."""
    return (
        game_rows(usage, "tdid", "pkgName")
        .groupBy(*group_cols, "tdid", "pkgName")
        .agg(any_active().alias("active"))
    )


def compute_audience_sizes(usage: DataFrame, *group_cols: str) -> DataFrame:
    """Count each game's non-null users (``cover_num``) and active users (``active_num``, may be 0)."""
    return (
        holdings(usage, *group_cols)
        .groupBy(*group_cols, "pkgName")
        .agg(count_if("active").alias("active_num"), count("*").alias("cover_num"))
    )

"""Monthly user profiles: features of each user's app portfolio.

An app can be recorded under several category codes, in which case its *first* record (lowest
``seq``) determines the category. Apps are keyed by package and hash for ``app_type_num``, and by
hash alone for the game counts. Deduplication happens before filtering to games, so an app whose
first code is null or a non-game code does not count as one of the user's games.

Records are aggregated per app, then per category, then per user. No step collects a user's apps
into one row, since a placeholder id can account for a large share of all apps. On large tables,
``reduce_by_user`` lets these steps share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count_if,
    create_map,
    explode,
    greatest,
    lit,
    log,
    map_from_entries,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
    xxhash64,
)

from playgauge.functions.statistics import max_by_with_tiebreak
from playgauge.functions.usage import category_key, is_game, is_game_key, all_not_null
from playgauge.plans.gathering import reduce_by_user
from playgauge.plans.grouping import aggregate_by, window_by
from playgauge.plans.ranking import first_row_per_group
from playgauge.schema import USER_KEYS

COUNT_FEATURES = ("app_num", "app_type_num", "game_type_num", "game_num")
FEATURES = (*COUNT_FEATURES, "ratio_game", "ratio_game_type")


def dedup_keep_first(usage: DataFrame) -> DataFrame:
    """Keep the first record per month, user, package and hash. Null keys compare as equal."""
    return reduce_by_user(
        usage,
        lambda df: first_row_per_group(df, [*USER_KEYS, "pkgName", "appHash"], "seq"),
    )


def select_profile_inputs(usage: DataFrame) -> DataFrame:
    """Select the columns needed to build profiles, dropping records with null user keys.

    ``build`` identifies a (package, hash) pair. It is only used as a grouping key and is never
    counted, so a digest is sufficient.
    """
    build_key = xxhash64("pkgName", all_not_null("pkgName"), "appHash")
    return usage.filter(all_not_null(*USER_KEYS)).select(
        *USER_KEYS,
        "appHash",
        "seq",
        build_key.alias("build"),
        category_key().alias("category"),
    )


def aggregate_profiles(records: DataFrame) -> DataFrame:
    """Aggregate the output of ``select_profile_inputs`` into one profile per user and month."""
    return reduce_by_user(records, _aggregate_user_profiles)


def build_user_profiles(usage: DataFrame) -> DataFrame:
    """Compute the ``COUNT_FEATURES`` per user and month, including users without games.

    ``game_mix`` maps each of the user's game category keys to their game count in that category.
    """
    return aggregate_profiles(select_profile_inputs(usage))


def filter_gamers(profiles: DataFrame) -> DataFrame:
    """Keep profiles with at least one game and add the two ratio features; 0/0 is null."""
    return profiles.filter(col("game_type_num") > 0).withColumns(
        {
            "ratio_game": try_divide("game_num", "app_num"),
            "ratio_game_type": try_divide("game_type_num", "app_type_num"),
        }
    )


def build_gamer_profiles(usage: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` and ``game_mix`` for users with a game, as input to demand metrics."""
    return filter_gamers(build_user_profiles(usage))


def count_games_by_category(usage: DataFrame) -> DataFrame:
    """Count each user's games (``hash_num``) per ``type_code``. Cheaper than a full profile."""
    first_code = min_by(when(is_game(), col("type_code")), "seq").alias("type_code")
    return (
        aggregate_by(
            usage.filter(all_not_null(*USER_KEYS)), [*USER_KEYS, "appHash"], first_code
        )
        .filter(all_not_null("type_code"))
        .groupBy(*USER_KEYS, "type_code")
        .agg(F.count("appHash").alias("hash_num"))
    )


def with_category_shares(game_counts: DataFrame) -> DataFrame:
    """Add the user's totals and the category's share (``type_ratio``) to per-category counts."""
    user_window = window_by(*USER_KEYS)
    return game_counts.withColumns(
        {
            "game_type_num": F.count("*").over(user_window),
            "game_num": F.sum("hash_num").over(user_window),
        }
    ).withColumn("type_ratio", try_divide("hash_num", "game_num"))


def user_app_profile(usage: DataFrame) -> DataFrame:
    """Count distinct apps and categories per user and month, including non-game apps."""
    return build_user_profiles(usage).select("tdid", "app_num", "app_type_num", "date")


def user_game_profile(usage: DataFrame) -> DataFrame:
    """Count distinct game categories and games per user and month, omitting users without games."""
    return (
        count_games_by_category(usage)
        .groupBy(*USER_KEYS)
        .agg(F.count("*").alias("game_type_num"), F.sum("hash_num").alias("game_num"))
        .select("tdid", "game_type_num", "game_num", "date")
    )


def user_category_games(usage: DataFrame) -> DataFrame:
    """Count distinct games per user, month and category."""
    return count_games_by_category(usage).select(
        "tdid", "type_code", col("hash_num").alias("game_num_pertype"), "date"
    )


def user_category_share(usage: DataFrame) -> DataFrame:
    """Compute each category's share of a user's games, per month."""
    return with_category_shares(count_games_by_category(usage)).select(
        "tdid",
        "game_type_num",
        "game_num",
        "type_code",
        col("hash_num").alias("game_num_pertype"),
        "type_ratio",
        "date",
    )


def user_demand_features(usage: DataFrame) -> DataFrame:
    """Return the six ``FEATURES`` per month for every user with at least one game."""
    return build_gamer_profiles(usage).select("tdid", *FEATURES, "date")


def user_taste_diversity(usage: DataFrame) -> DataFrame:
    """Measure the category diversity of each user's games and find the user's main category.

    ``entropy`` is the Shannon entropy of the category shares, and ``concentration`` is the sum of
    their squares. Games with a null hash are excluded.
    """
    game_counts = count_games_by_category(usage).filter(col("hash_num") > 0)
    count = col("hash_num")
    total = F.sum("hash_num")
    entropy = (total * log(total) - F.sum(count * log(count))) / total
    return aggregate_by(
        game_counts,
        USER_KEYS,
        total.alias("game_num"),
        entropy.alias("entropy"),
        (F.sum(count * count) / (total * total)).alias("concentration"),
        max_by_with_tiebreak("type_code", by="hash_num").alias("main_code"),
        (F.max(count) / total).alias("main_share"),
    )


def row_order_sensitivity(usage: DataFrame) -> DataFrame:
    """Count the profiles per month that would change if deduplication kept the last record."""
    keep_first, keep_last = (
        _count_feature_aggregates(col("choice") == strategy)
        for strategy in ("first", "last")
    )
    change_flags = {
        f"{stem}_changed": keep_first[f"{stem}_num"] != keep_last[f"{stem}_num"]
        for stem in ("app_type", "game", "game_type")
    }
    flags = {
        "gamers_first": keep_first["game_type_num"] > 0,
        "gamers_last": keep_last["game_type_num"] > 0,
        **change_flags,
        "any_changed": greatest(*change_flags.values()),
    }

    def flag_users(records: DataFrame) -> DataFrame:
        # Explode a map because ``unpivot`` would make Spark lose track of the partitioning.
        category_by_strategy = create_map(lit("first"), "first", lit("last"), "last")
        app_categories = _get_first_and_last_categories(records).select(
            *USER_KEYS,
            "appHash",
            "per_hash",
            explode(category_by_strategy).alias("choice", "category"),
        )
        grouped = _count_hashes_by_category(app_categories, "choice").groupBy(
            *USER_KEYS
        )
        return grouped.agg(*(flag.alias(name) for name, flag in flags.items()))

    return (
        reduce_by_user(select_profile_inputs(usage), flag_users)
        .groupBy("date")
        .agg(
            F.count("*").alias("user_num"),
            *(count_if(name).alias(name) for name in flags),
        )
    )


def _aggregate_user_profiles(records: DataFrame) -> DataFrame:
    category_counts = _count_hashes_by_category(
        _get_first_and_last_categories(records).withColumnRenamed("first", "category")
    )
    feature_aggs = (
        agg.alias(name) for name, agg in _count_feature_aggregates(lit(True)).items()
    )
    map_entry = when(is_game_key() & col("leads"), struct("category", "hash_num"))
    game_mix = map_from_entries(collect_list(map_entry)).alias("game_mix")
    return aggregate_by(category_counts, USER_KEYS, *feature_aggs, game_mix)


def _get_first_and_last_categories(records: DataFrame) -> DataFrame:
    """Get the ``first`` and ``last`` category per hash and per build in a single aggregation."""
    per_hash = col("per_hash")
    return (
        records.withColumn("per_hash", explode(lit([True, False])))
        .groupBy(
            *USER_KEYS,
            per_hash,
            when(per_hash, col("appHash")).alias("appHash"),
            when(~per_hash, col("build")).alias("build"),
        )
        .agg(
            min_by("category", "seq").alias("first"),
            max_by("category", "seq").alias("last"),
        )
    )


def _count_hashes_by_category(app_categories: DataFrame, *extra_keys: str) -> DataFrame:
    """Count non-null hashes per user and category.

    ``leads`` is true if any hash, including a null one, is assigned to the category.
    """
    return app_categories.groupBy(*USER_KEYS, "category", *extra_keys).agg(
        count_if(col("per_hash") & all_not_null("appHash")).alias("hash_num"),
        bool_or("per_hash").alias("leads"),
    )


def _count_feature_aggregates(condition: Column) -> dict[str, Column]:
    """Return ``COUNT_FEATURES`` aggregates over a user's category counts matching ``condition``."""
    is_game_category = condition & is_game_key() & col("leads")
    return {
        "app_num": F.sum(when(condition, col("hash_num")).otherwise(0)),
        "app_type_num": count_if(condition & all_not_null("category")),
        "game_type_num": count_if(is_game_category),
        "game_num": F.sum(when(is_game_category, col("hash_num")).otherwise(0)),
    }

"""Market basket analysis of games: frequent itemsets and greedy maximum coverage of users."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    arrays_overlap,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    product,
    size,
    sort_array,
    when,
)

from playgauge.functions.statistics import max_by_with_tiebreak
from playgauge.functions.usage import all_not_null
from playgauge.operators.audiences import holdings
from playgauge.operators.performance import panel_size
from playgauge.plans.joins import create_local_table, skew_safe_join
from playgauge.plans.months import MonthIndex
from playgauge.plans.pairs import BLOCK_SIZE, block_index
from playgauge.plans.scratch import ScratchDir, materialize
from playgauge.schema import USER_KEYS


def frequent_game_bundles(
    usage: DataFrame, min_support: float = 0.005, min_users: int = 3, max_games: int = 4
) -> DataFrame:
    """Find frequent itemsets (bundles) of two to ``max_games`` games in users' baskets.

    Bundles grow one game at a time, and only frequent ones are extended. Baskets are first pruned
    to the frequent games, of which there are at most (mean basket size / ``min_support``)
    regardless of data volume, and identical baskets are merged. MLlib's FP-growth is not used
    because it cannot limit itemset length: three large baskets sharing 40 games yield 2**40 sets.
    """
    with ScratchDir(usage.sparkSession, "bundles") as scratch:
        user_games = scratch.save(holdings(usage).drop("active"))
        basket_count = user_games.select(count_distinct("tdid")).first()[0]
        min_count = max(min_users, math.ceil(Fraction(str(min_support)) * basket_count))
        frequent_games = scratch.save(
            user_games.groupBy("pkgName")
            .count()
            .filter(col("count") >= min_count)
            .withColumn("game", monotonically_increasing_id())
        )
        baskets = (
            skew_safe_join(user_games, frequent_games, ["pkgName"])
            .groupBy("tdid")
            .agg(sort_array(collect_list("game")).alias("rest"))
            .groupBy("rest")
            .agg(count("*").alias("user_num"))
        )
        bundles = _mine_frequent_bundles(baskets, min_count, max_games, scratch)
        support = col("user_num") / basket_count
        bundle_stats = (
            skew_safe_join(
                bundles.withColumn("game", explode("bundle")), frequent_games, ["game"]
            )
            .groupBy("user_num", "bundle")
            .agg(
                sort_array(collect_list("pkgName")).alias("games"),
                count("*").alias("game_num"),
                (support / product(col("count") / basket_count)).alias("lift"),
            )
            .select("games", "game_num", "user_num", support.alias("support"), "lift")
        )
        return materialize(bundle_stats, "bundles")


def _mine_frequent_bundles(
    baskets: DataFrame, min_count: int, max_games: int, scratch: ScratchDir
) -> DataFrame:
    """Return each frequent ``bundle`` and its support count, ``user_num``.

    Each row in the loop represents the users who have both the prefix ``bundle`` and the suffix
    ``rest``, the games that sort after it.
    """
    projected_baskets = baskets.withColumn("bundle", array().cast("array<bigint>"))
    result = projected_baskets.select("bundle", "user_num").limit(0)
    extended_bundle = array_append("bundle", col("game")).alias("bundle")
    for _ in range(max_games - 1):
        suffix = F.slice("rest", col("at") + 2, size("rest")).alias("rest")
        projected_baskets = scratch.save(
            projected_baskets.select("*", posexplode("rest").alias("at", "game"))
            .filter(col("at") + 1 < size("rest"))
            .groupBy(extended_bundle, suffix)
            .agg(F.sum("user_num").alias("user_num"))
        )
        frequent = scratch.save(
            projected_baskets.withColumn("game", explode("rest"))
            .groupBy("bundle", "game")
            .agg(F.sum("user_num").alias("user_num"))
            .filter(col("user_num") >= min_count)
        )
        result = result.unionByName(frequent.select(extended_bundle, "user_num"))
        extensions = frequent.groupBy("bundle").agg(
            collect_list("game").alias("extensions")
        )
        pruned_suffix = sort_array(array_intersect("rest", "extensions")).alias("rest")
        projected_baskets = skew_safe_join(
            projected_baskets, extensions, ["bundle"]
        ).select("bundle", pruned_suffix, "user_num")
    return result


def reach_portfolio(
    usage: DataFrame, max_games: int = 10, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Greedily select up to ``max_games`` games per month to maximize active-user reach.

    Users are shuffled once to build the baskets. Each iteration then scans the baskets once for
    all months and collects one row per month to the driver.
    """
    spark = usage.sparkSession
    months = MonthIndex.of(usage)
    selected_games: list[list[str]] = [[] for _ in months.labels]
    rows = []
    with ScratchDir(spark, "portfolio") as scratch:
        baskets = scratch.save(_build_played_baskets(usage, months, block_size))
        for pick_no in range(1, max_games + 1):
            top_games = _select_max_marginal_reach(baskets, selected_games).collect()
            if not top_games:
                break
            for month, package, added_num in top_games:
                selected_games[month].append(package)
                rows.append((months.labels[month], pick_no, package, added_num))

    schema = "date string, pick_no bigint, pkgName string, added_num bigint"
    cumulative_window = Window.partitionBy("date").orderBy("pick_no")
    return (
        create_local_table(spark, rows, schema)
        .withColumn("reached_num", F.sum("added_num").over(cumulative_window))
        .join(panel_size(usage), "date")
        .withColumn("reach", col("reached_num") / col("user_num"))
        .drop("user_num")
    )


def _build_played_baskets(
    usage: DataFrame, months: MonthIndex, block_size: int
) -> DataFrame:
    """Build monthly baskets of played games, merging identical baskets into one row with a count.

    Baskets larger than ``block_size`` are split into blocks with the user id in ``owner``.
    """
    played = holdings(usage.filter("is_active"), "date").drop("active")
    basket_sizes = played.groupBy(*USER_KEYS).agg(count("*").alias("size"))
    return (
        skew_safe_join(
            played, basket_sizes.filter(col("size") > block_size), USER_KEYS, "left"
        )
        .groupBy("tdid", "date", block_index("pkgName", block_size).alias("block"))
        .agg(sort_array(collect_list("pkgName")).alias("games"))
        .groupBy(
            months.position().alias("month"),
            when(all_not_null("block"), col("tdid")).alias("owner"),
            "games",
        )
        .count()
    )


def _select_max_marginal_reach(
    baskets: DataFrame, selected_games: list[list[str]]
) -> DataFrame:
    """Return, per month, the game with the most users not yet reached by ``selected_games``."""
    portfolio = get(lit(selected_games).cast("array<array<string>>"), col("month"))
    is_reached = arrays_overlap("games", portfolio)
    unsplit_baskets = baskets.filter(~all_not_null("owner"))
    blocks = baskets.filter(all_not_null("owner"))
    unreached = unsplit_baskets.filter(~is_reached).unionByName(
        skew_safe_join(
            blocks, blocks.filter(is_reached), ["month", "owner"], "left_anti"
        )
    )
    return (
        unreached.withColumn("pkgName", explode("games"))
        .groupBy("month", "pkgName")
        .agg(F.sum("count").alias("users"))
        .groupBy("month")
        .agg(max_by_with_tiebreak("pkgName", by="users"), F.max("users"))
    )

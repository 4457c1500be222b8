"""Audience overlap between games and between categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    sort_array,
    struct,
    when,
)

from playgauge.functions.usage import is_game, all_not_null
from playgauge.operators.audiences import get_category_players, holdings
from playgauge.operators.performance import panel_size, with_month_totals
from playgauge.plans.components import symmetrize_edges
from playgauge.plans.joins import skew_safe_join
from playgauge.plans.pairs import count_shared_users
from playgauge.plans.ranking import top_n_per_group
from playgauge.schema import CATEGORY_KEYS, GAME_KEYS, LISTING_KEYS, USER_KEYS


def audience_overlaps(usage: DataFrame, *group_keys: str) -> DataFrame:
    """Compute Jaccard similarity per ``group_keys`` for game pairs sharing at least two users."""
    union_size = col("a_num") + col("b_num") - col("both_num")
    pairs = count_shared_users(holdings(usage, *group_keys), group_keys)
    return pairs.withColumn("jaccard", col("both_num") / union_size)


def game_co_install(usage: DataFrame) -> DataFrame:
    """Compute shared user counts, Jaccard similarity and lift per month and game pair."""
    pairs = audience_overlaps(usage, "date")
    expected = col("a_num").cast("double") * col("b_num") / col("user_num")
    return with_month_totals(pairs, panel_size(usage)).select(
        *pairs.columns, (col("both_num") / expected).alias("lift")
    )


def similar_games(usage: DataFrame, places: int = 10) -> DataFrame:
    """Return each game's top ``places`` neighbors by Jaccard similarity over the whole period."""
    neighbors = symmetrize_edges(audience_overlaps(usage), "pkg_a", "pkg_b")
    return top_n_per_group(
        neighbors, ["pkg_a"], [desc("jaccard"), "pkg_b"], places
    ).select(
        col("pkg_a").alias("pkgName"),
        "place",
        col("pkg_b").alias("similar_pkg"),
        "both_num",
        "jaccard",
    )


def game_loyalty(usage: DataFrame) -> DataFrame:
    """Measure player exclusivity for each game within its category, per month.

    ``exclusive_num`` counts players who play no other game in the category, ``rivals_mean`` is the
    mean number of other games they play in it, and ``play_share`` is the game's mean share of each
    player's games in the category.
    """
    played_games = holdings(usage.filter("is_active"), *CATEGORY_KEYS)
    player_keys = [*CATEGORY_KEYS, "tdid"]
    game_count = col("count")
    return (
        skew_safe_join(
            played_games, played_games.groupBy(*player_keys).count(), player_keys
        )
        .groupBy(*LISTING_KEYS)
        .agg(
            count("*").alias("active_num"),
            count_if(game_count == 1).alias("exclusive_num"),
            avg(game_count - 1).alias("rivals_mean"),
            avg(1 / game_count).alias("play_share"),
        )
    )


def category_overlap(usage: DataFrame) -> DataFrame:
    """Compute the overlap in users and active users for each ordered pair of game categories.

    Users are first counted by their category set (``mix``), which has at most one entry per game
    category regardless of how many games they have. Pairs are then generated per distinct set
    instead of per user.
    """
    category_sets = (
        get_category_players(usage)
        .groupBy("tdid", "date")
        .agg(sort_array(collect_list(struct("type_code", "played"))).alias("mix"))
        .groupBy("date", "mix")
        .count()
    )
    both_played = col("a.played") & col("b.played")
    pairs = (
        category_sets.withColumn("a", explode("mix"))
        .withColumn("b", explode("mix"))
        .groupBy(
            "date",
            col("a.type_code").alias("code_a"),
            col("b.type_code").alias("code_b"),
        )
        .agg(
            F.sum("count").alias("both_num"),
            F.sum(when(both_played, col("count")).otherwise(0)).alias(
                "both_active_num"
            ),
        )
    )
    # The self-pair has the largest overlap, so the maximum is the category's total user count.
    return (
        pairs.withColumn(
            "a_num", F.max("both_num").over(Window.partitionBy("date", "code_a"))
        )
        .filter(col("code_a") != col("code_b"))
        .withColumn("a_share", col("both_num") / col("a_num"))
    )


def nongame_affinity(usage: DataFrame) -> DataFrame:
    """Compute each non-game category's share of a game's users and its lift over the panel."""
    game_users = holdings(usage, "date").drop("active")
    nongame_users = (
        usage.filter(~is_game() & all_not_null(*USER_KEYS))
        .select(*USER_KEYS, col("type_code").alias("other_code"))
        .distinct()
    )
    base_rates = (
        nongame_users.groupBy("date", "other_code")
        .count()
        .join(panel_size(usage), "date")
        .select(
            "date", "other_code", (col("count") / col("user_num")).alias("base_rate")
        )
    )
    # Collect each user's non-game categories into one array so that the join does not fan out.
    user_categories = nongame_users.groupBy("tdid", "date").agg(
        collect_list("other_code").alias("codes")
    )
    overlaps = (
        skew_safe_join(game_users, user_categories, USER_KEYS)
        .select(*GAME_KEYS, explode("codes").alias("other_code"))
        .groupBy(*GAME_KEYS, "other_code")
        .agg(count("*").alias("both_num"))
    )
    sizes = game_users.groupBy(*GAME_KEYS).agg(count("*").alias("cover_num"))
    share = col("both_num") / col("cover_num")
    return skew_safe_join(
        overlaps.join(sizes, list(GAME_KEYS)), base_rates, ["date", "other_code"]
    ).select(
        *overlaps.columns,
        "cover_num",
        share.alias("share"),
        (share / col("base_rate")).alias("lift"),
    )

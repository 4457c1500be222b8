"""Exact co-occurrence counts for game pairs, on skewed data where one user id can have most games.

A self-join on the user id would produce a quadratic number of rows for that id in a single task.
``count_shared_users`` never expands that id, and the baskets (per-user game sets) that do have to
be expanded are split into tiles of bounded size that are distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from playgauge.plans.grouping import aggregate_by
from playgauge.plans.joins import skew_safe_join
from playgauge.plans.scratch import materialize
from playgauge.session import get_shuffle_partitions

BLOCK_SIZE = 256


def block_index(item_col: str, block_size: int = BLOCK_SIZE) -> Column:
    """Hash an item to a block, deriving the block count from its group's ``size`` column."""
    return pmod(xxhash64(item_col), _block_count("size", block_size))


def generate_bipartite_pairs(
    df: DataFrame,
    group_keys: Sequence[str],
    item_col: str,
    is_left: Column,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cross join each group's left items (``a``) with its right items (``b``), tile by tile.

    Each row must carry the item count of its own side (``size``) and of the opposite side
    (``other_size``). It is replicated once per block of the opposite side.
    """
    own_block = col("own")
    other_block = col("other")
    tiled = _replicate_across_blocks(df, item_col, "other_size", block_size).select(
        *group_keys,
        when(is_left, own_block).otherwise(other_block).alias("row"),
        when(is_left, other_block).otherwise(own_block).alias("column"),
        when(is_left, col(item_col)).alias("a"),
        when(~is_left, col(item_col)).alias("b"),
    )
    return _expand_tiles(tiled, group_keys).select(*group_keys, "a", "b")


def count_shared_users(
    user_games: DataFrame, scope_keys: Sequence[str] = (), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Count shared users for every game pair that has at least two, grouped by ``scope_keys``.

    ``user_games`` has one row per scope, ``tdid`` and ``pkgName``. The result has the scope keys,
    the pair with ``pkg_a`` sorted before ``pkg_b``, the shared user count (``both_num``) and each
    game's user count (``a_num``, ``b_num``).

    A game's *anchor* is its user with the most games, and the game is removed from that user's
    basket before pairs are generated. This empties the largest basket and reduces every other to
    its overlap with larger ones. Counts stay exact: among a pair's shared users, only the one with
    the largest basket can be an anchor of either game, so any other user still generates the pair,
    and a single lookup determines whether the anchor must be added to its count.
    """
    user_keys = [*scope_keys, "tdid"]
    games, non_anchors = _split_anchor_holdings(user_games, scope_keys)
    pairs = (
        generate_pairs_within_groups(non_anchors, user_keys, "game", block_size)
        .groupBy("a", "b")
        .count()
    )
    for side in ("a", "b"):
        game_details = games.select(
            col("game").alias(side), struct("*").alias(f"game_{side}")
        )
        pairs = skew_safe_join(pairs, game_details, [side])

    # Only the smaller anchor needs a lookup: an anchor that also has the other game cannot have a
    # larger basket than that game's own anchor.
    anchor_a = col("game_a.anchor")
    anchor_b = col("game_b.anchor")
    keyed_pairs = pairs.withColumns(
        {
            "tdid": least(anchor_a, anchor_b)["tdid"],
            "game": when(anchor_a < anchor_b, col("b")).otherwise(col("a")),
        }
    )
    user_game_lookup = non_anchors.select("tdid", "game", lit(True).alias("held"))
    anchor_has_both = (anchor_a == anchor_b) | col("held").isNotNull()
    first = least("game_a", "game_b")
    second = greatest("game_a", "game_b")
    return (
        skew_safe_join(keyed_pairs, user_game_lookup, ["tdid", "game"], "left")
        .select(
            *(first[name].alias(name) for name in scope_keys),
            first["pkgName"].alias("pkg_a"),
            second["pkgName"].alias("pkg_b"),
            (col("count") + anchor_has_both.cast("long")).alias("both_num"),
            first["user_num"].alias("a_num"),
            second["user_num"].alias("b_num"),
        )
        .filter(col("both_num") >= 2)
    )


def _split_anchor_holdings(
    user_games: DataFrame, scope_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return games with at least two users, with ids and anchors, and their non-anchor users."""
    user_keys = [*scope_keys, "tdid"]
    game_keys = ["pkgName", *scope_keys]
    with_size = skew_safe_join(
        user_games,
        user_games.groupBy(*user_keys).agg(count("*").alias("size")),
        user_keys,
    )
    with_size = materialize(with_size.select(*user_keys, "pkgName", "size"), "holdings")
    games = materialize(
        with_size.groupBy(*game_keys)
        .agg(
            count("*").alias("user_num"), F.max(struct("size", "tdid")).alias("anchor")
        )
        .filter(col("user_num") >= 2)
        .withColumn("game", monotonically_increasing_id()),
        "games",
    )
    non_anchors = skew_safe_join(with_size, games, game_keys).filter(
        col("tdid") != col("anchor.tdid")
    )
    return games, non_anchors.select(*user_keys, "game", "size")


def generate_pairs_within_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    item_col: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Generate item pairs ``a < b`` per group, tile by tile. Rows need their group's ``size``."""
    own_block = col("own")
    other_block = col("other")
    tiled = _replicate_across_blocks(
        df.filter(col("size") > 1), item_col, "size", block_size
    ).select(
        *group_keys,
        least(own_block, other_block).alias("row"),
        greatest(own_block, other_block).alias("column"),
        when(own_block <= other_block, col(item_col)).alias("a"),
        when(own_block >= other_block, col(item_col)).alias("b"),
    )
    return (
        _expand_tiles(tiled, group_keys)
        .filter((col("row") < col("column")) | (col("a") < col("b")))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    )


def _block_count(size_col: str, block_size: int) -> Column:
    return ceil(col(size_col) / block_size)


def _replicate_across_blocks(
    df: DataFrame, item_col: str, other_size_col: str, block_size: int
) -> DataFrame:
    """Add each row's ``own`` block and replicate the row for every ``other`` block to pair with."""
    return df.select(
        "*",
        block_index(item_col, block_size).alias("own"),
        explode(sequence(lit(0), _block_count(other_size_col, block_size) - 1)).alias(
            "other"
        ),
    )


def _expand_tiles(tiled: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    tile_keys = [*group_keys, "row", "column"]
    # An explicit partition count stops AQE from coalescing partitions that explode will enlarge.
    num_partitions = get_shuffle_partitions(tiled.sparkSession)
    aggregations = collect_list("a").alias("lefts"), collect_list("b").alias("rights")
    return (
        aggregate_by(
            tiled.repartition(num_partitions, *tile_keys), tile_keys, *aggregations
        )
        .select(*tile_keys, explode("lefts").alias("a"), "rights")
        .select(*tile_keys, "a", explode("rights").alias("b"))
    )

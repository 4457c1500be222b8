"""User switching between games, and game centrality in the resulting graph.

A user who has A but not B in one month, and B but not A in the next, makes a *switch* from A to B.
Dropping two games and adding three in the same month is one *event* of six switches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
)

from playgauge.operators.retention import explode_holding_months, build_game_histories
from playgauge.plans.fixed_point import compute_steady_state_flow
from playgauge.plans.joins import skew_safe_join
from playgauge.plans.months import MonthIndex
from playgauge.plans.pairs import generate_bipartite_pairs
from playgauge.plans.scratch import ScratchDir, materialize

_EVENT_KEY = ["tdid", "month"]


def game_switching(usage: DataFrame) -> DataFrame:
    """Count switches and distinct users for each ordered pair of games across all months.

    Every switch contributes to an output row, so none can be pruned. Pairs for large events are
    generated in tiles distributed across the cluster.
    """
    months = MonthIndex.of(usage)
    changes = _get_game_changes(build_game_histories(usage, months), months)
    event_games = skew_safe_join(changes, _aggregate_switch_events(changes), _EVENT_KEY)
    flows = (
        _build_switch_pairs(event_games, "pkgName")
        .groupBy(col("a").alias("from_pkg"), col("b").alias("to_pkg"))
        .agg(count("*").alias("switch_num"), count_distinct("tdid").alias("user_num"))
    )
    outflows = (
        event_games.filter("dropped")
        .groupBy(col("pkgName").alias("from_pkg"))
        .agg(F.sum("add_num").alias("outflow"))
    )
    return skew_safe_join(flows, outflows, ["from_pkg"]).select(
        *flows.columns, (col("switch_num") / col("outflow")).alias("from_share")
    )


def game_centrality(
    usage: DataFrame, damping: float = 0.85, hub_size: int = 64
) -> DataFrame:
    """Compute each game's PageRank and weighted in- and out-degree in the switching graph.

    Small events are aggregated into direct edges between games. An event with more than
    ``hub_size`` games becomes an intermediate hub node between the dropped and added games,
    which carries the same flow with one edge per game instead of one per pair.
    """
    months = MonthIndex.of(usage)
    with ScratchDir(usage.sparkSession, "centrality") as scratch:
        histories = scratch.save(build_game_histories(usage, months).drop("played"))
        changes = _get_game_changes(histories, months)
        events = _aggregate_switch_events(changes).withColumn(
            "hub", -1 - monotonically_increasing_id()
        )
        events = scratch.save(events)
        event_games = skew_safe_join(changes, events, _EVENT_KEY)
        games = scratch.save(_build_game_nodes(histories, event_games))

        is_hub = col("drop_num") + col("add_num") > hub_size
        inflow = games.select("node", lit(1.0).alias("flow")).union(
            events.filter(is_hub).select("hub", lit(0.0))
        )
        event_games = skew_safe_join(event_games, games, ["pkgName"]).withColumn(
            "per_switch", try_divide(lit(damping), "out_weight")
        )
        edges = _build_direct_edges(event_games.filter(~is_hub)).union(
            _build_hub_edges(event_games.filter(is_hub))
        )

        # Teleportation is uniform over games, so the flow equals PageRank up to a constant factor.
        game_flows = scratch.save(
            games.join(compute_steady_state_flow(inflow, edges, scratch), "node")
        )
        score = col("flow") / game_flows.select(F.sum("flow")).first()[0]
        return materialize(
            game_flows.select(
                "pkgName", score.alias("score"), "in_weight", "out_weight"
            ),
            "centrality",
        )


def _get_game_changes(histories: DataFrame, months: MonthIndex) -> DataFrame:
    """Return one row per user, month and changed game; ``dropped`` is false for added games."""
    changes = explode_holding_months(histories, months).filter(col("has") != col("had"))
    return changes.select(*_EVENT_KEY, "pkgName", col("had").alias("dropped"))


def _aggregate_switch_events(changes: DataFrame) -> DataFrame:
    dropped = col("dropped")
    return (
        changes.groupBy(*_EVENT_KEY)
        .agg(count_if(dropped).alias("drop_num"), count_if(~dropped).alias("add_num"))
        .filter((col("drop_num") > 0) & (col("add_num") > 0))
    )


def _build_switch_pairs(event_games: DataFrame, game_column: str) -> DataFrame:
    """Return one row per switch, from the dropped game ``a`` to the added game ``b``."""
    dropped = col("dropped")
    drop_num = col("drop_num")
    add_num = col("add_num")
    size_columns = {
        "size": when(dropped, drop_num).otherwise(add_num),
        "other_size": when(dropped, add_num).otherwise(drop_num),
    }
    return generate_bipartite_pairs(
        event_games.withColumns(size_columns), _EVENT_KEY, game_column, dropped
    )


def _build_game_nodes(histories: DataFrame, event_games: DataFrame) -> DataFrame:
    weights = event_games.groupBy("pkgName").agg(
        F.sum(when(~col("dropped"), col("drop_num"))).alias("in_weight"),
        F.sum(when(col("dropped"), col("add_num"))).alias("out_weight"),
    )
    games = (
        histories.select("pkgName")
        .distinct()
        .join(weights, "pkgName", "left")
        .fillna(0)
    )
    return games.withColumn("node", monotonically_increasing_id())


def _build_direct_edges(event_games: DataFrame) -> DataFrame:
    endpoints = event_games.withColumn("end", struct("node", "per_switch"))
    return (
        _build_switch_pairs(endpoints, "end")
        .groupBy(col("a.node").alias("node"), col("b.node").alias("target"))
        .agg(F.sum("a.per_switch").alias("share"))
    )


def _build_hub_edges(event_games: DataFrame) -> DataFrame:
    dropped = col("dropped")
    return event_games.select(
        when(dropped, col("node")).otherwise(col("hub")).alias("node"),
        when(dropped, col("hub")).otherwise(col("node")).alias("target"),
        when(dropped, col("per_switch") * col("add_num"))
        .otherwise(1 / col("add_num"))
        .alias("share"),
    )

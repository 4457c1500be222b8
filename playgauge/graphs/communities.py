"""Community detection to find submarkets: groups of games with overlapping audiences."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)

from playgauge.functions.statistics import deterministic_uniform
from playgauge.functions.usage import category_key, all_not_null
from playgauge.operators.audiences import game_rows
from playgauge.operators.overlap import audience_overlaps
from playgauge.plans.components import symmetrize_edges, connected_components
from playgauge.plans.joins import skew_safe_join
from playgauge.plans.scratch import ScratchDir, materialize

# Fraction of the nodes with a positive gain that move in each iteration. Moving all of them at
# once would make neighbours oscillate between communities.
_MOVE_FRACTION = 0.8


class _CommunityAssignment(NamedTuple):
    """Nodes with their ``community``, best alternative (``target``) and modularity ``gain``."""

    nodes: DataFrame
    modularity: float
    total_gain: float
    keenest_node: int


def game_communities(usage: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Cluster games into connected communities by optimising weighted modularity.

    Games with at least two users in common share an edge, weighted by Jaccard similarity.
    Communities are initialised from category codes, then games move to their best neighbouring
    community until the total gain of all single-node moves is within ``tolerance``. Modularity
    never decreases, so the result fits the audiences at least as well as the codes do.
    """
    with ScratchDir(usage.sparkSession, "communities") as scratch:
        overlaps = scratch.save(
            audience_overlaps(usage).select("pkg_a", "pkg_b", "jaccard")
        )
        overlaps = symmetrize_edges(overlaps, "pkg_a", "pkg_b")
        games = scratch.save(_build_game_nodes(usage, overlaps))
        for side in ("a", "b"):
            node_ids = games.select(
                col("pkgName").alias(f"pkg_{side}"), col("node").alias(side)
            )
            overlaps = skew_safe_join(overlaps, node_ids, [f"pkg_{side}"])
        edges = scratch.save(overlaps.select("a", "b", col("jaccard").alias("weight")))

        nodes = games.filter(all_not_null("degree")).select(
            "node", "degree", "community"
        )
        if total_degree := nodes.select(F.sum("degree")).first()[0]:
            nodes = _LocalMovingOptimizer(edges, total_degree, scratch).run(
                nodes, tolerance
            )

        members = games.drop("community").join(
            nodes.select("node", "community"), "node", "left"
        )
        labels = members.groupBy("community").agg(F.min("pkgName").alias("name"))
        labelled_games = skew_safe_join(members, labels, ["community"], "left").select(
            "pkgName", coalesce("name", "pkgName").alias("community"), "edge_num"
        )
        return materialize(labelled_games, "communities")


def _build_game_nodes(usage: DataFrame, overlaps: DataFrame) -> DataFrame:
    degrees = overlaps.groupBy(col("pkg_a").alias("pkgName")).agg(
        F.count("*").alias("edge_num"), F.sum("jaccard").alias("degree")
    )
    return (
        game_rows(usage, "tdid", "pkgName")
        .select("pkgName", "type_code")
        .distinct()
        .groupBy("pkgName")
        .agg(F.min("type_code").alias("type_code"))
        .join(degrees, "pkgName", "left")
        .fillna(0, "edge_num")
        .withColumns(
            {"node": monotonically_increasing_id(), "community": category_key()}
        )
    )


class _LocalMovingOptimizer:
    """Modularity optimisation by parallel local moving. Expects each edge in both directions."""

    def __init__(
        self, edges: DataFrame, total_degree: float, scratch: ScratchDir
    ) -> None:
        self._edges = edges
        self._total_degree = total_degree
        self._scratch = scratch
        self._seeds: Iterator[int] = count()

    def run(self, nodes: DataFrame, tolerance: float) -> DataFrame:
        assignment = self._assess(nodes)
        while True:
            # Splitting communities enables new moves, so converge to half the tolerance first.
            while assignment.total_gain > tolerance / 2:
                assignment = self._improve(assignment)
            assignment = self._assess(self._connected_parts(assignment.nodes))
            if assignment.total_gain <= tolerance:
                return assignment.nodes

    def _improve(self, assignment: _CommunityAssignment) -> _CommunityAssignment:
        """Move a sample of nodes, halving the fraction until modularity increases.

        This terminates because moving only the highest-gain node always increases modularity.
        """
        fraction = _MOVE_FRACTION
        while True:
            is_sampled = (col("gain") > 0) & (
                deterministic_uniform(next(self._seeds), "node") < fraction
            )
            should_move = is_sampled | (col("node") == assignment.keenest_node)
            community = when(should_move, col("target")).otherwise(col("community"))
            candidate = self._assess(
                assignment.nodes.select("node", "degree", community.alias("community"))
            )
            if candidate.modularity > assignment.modularity:
                return candidate
            fraction /= 2

    def _assess(self, nodes: DataFrame) -> _CommunityAssignment:
        totals = nodes.groupBy("community").agg(F.sum("degree").alias("total"))
        neighbours = nodes.select(
            col("node").alias("b"), col("community").alias("target")
        )
        weights = (
            skew_safe_join(self._edges, neighbours, ["b"])
            .select(col("a").alias("node"), "target", "weight")
            .union(nodes.select("node", "community", lit(0.0)))
            .groupBy("node", "target")
            .agg(F.sum("weight").alias("weight"))
        )
        weights = skew_safe_join(
            weights, totals.withColumnRenamed("community", "target"), ["target"]
        )

        degree_share = col("degree") / self._total_degree
        # Modularity contribution: the node's edge weight into a community minus the expected weight.
        score = (col("weight") - degree_share * col("total")) / self._total_degree
        is_current = col("target") == col("community")
        current_score = F.max(when(is_current, score))
        best_move = F.max(when(~is_current, struct(score.alias("pull"), "target")))
        scored_nodes = self._scratch.save(
            skew_safe_join(weights, nodes, ["node"])
            .groupBy("node", "degree", "community")
            .agg(
                current_score.alias("modularity"),
                best_move["target"].alias("target"),
                greatest(
                    2 * (best_move["pull"] - current_score - degree_share**2), lit(0.0)
                ).alias("gain"),
            )
        )
        summary = scored_nodes.select(
            F.sum("modularity"), F.sum("gain"), max_by("node", "gain")
        )
        return _CommunityAssignment(scored_nodes, *summary.first())

    def _connected_parts(self, nodes: DataFrame) -> DataFrame:
        """Split each community into its connected components, which never lowers modularity."""
        edges = self._edges
        for side in ("a", "b"):
            memberships = nodes.select(
                col("node").alias(side), col("community").alias(f"home_{side}")
            )
            edges = skew_safe_join(edges, memberships, [side])
        internal_edges = edges.filter(
            (col("home_a") == col("home_b")) & (col("a") < col("b"))
        )
        components = connected_components(internal_edges, self._scratch)
        community = coalesce("component", "node").alias("community")
        return self._scratch.save(
            nodes.join(components, "node", "left").select("node", "degree", community)
        )

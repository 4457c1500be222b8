"""Connected components by randomized contraction.

Each iteration merges every node into the nearby node with the lowest hash, then repeats on the
contracted graph with a different hash. An iteration eliminates a constant fraction of the nodes
regardless of topology, so even a long chain needs only O(log n) iterations (based on Bögeholz,
Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from playgauge.plans.grouping import aggregate_by
from playgauge.plans.joins import skew_safe_join
from playgauge.plans.scratch import ScratchDir


def symmetrize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each edge in both directions."""
    forward = struct(col(src_col), col(dst_col))
    backward = struct(col(dst_col).alias(src_col), col(src_col).alias(dst_col))
    other_cols = [name for name in edges.columns if name not in (src_col, dst_col)]
    return edges.select(inline(array(forward, backward)), *other_cols)


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with the smallest node in its ``component``.

    Nodes that have only self-loops are omitted. The result is backed by files in ``scratch``.
    """
    remaining_edges = scratch.save(
        _drop_self_loops_and_duplicates(symmetrize_edges(edges, "a", "b"))
    )
    assignments = remaining_edges.select(col("a").alias("node"), "a").distinct()
    for iteration in count():
        if remaining_edges.isEmpty():
            break
        representatives = scratch.save(
            _choose_representatives(remaining_edges, iteration)
        )
        assignments = _relabel_with_representatives(assignments, representatives, "a")
        contracted_edges = _relabel_with_representatives(
            _relabel_with_representatives(remaining_edges, representatives, "a"),
            representatives,
            "b",
        )
        remaining_edges = scratch.save(
            _drop_self_loops_and_duplicates(contracted_edges)
        )
    assignments = scratch.save(assignments)
    component_ids = assignments.groupBy("a").agg(F.min("node").alias("component"))
    return skew_safe_join(assignments, component_ids, ["a"]).select("node", "component")


def _drop_self_loops_and_duplicates(edges: DataFrame) -> DataFrame:
    return edges.filter(col("a") != col("b")).select("a", "b").distinct()


def _choose_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-hash node within two hops, so a star contracts in one step."""
    hashed_endpoints = [
        struct(
            xxhash64(lit(str(iteration)), node_col).alias("lot"),
            col(node_col).alias("node"),
        )
        for node_col in ("a", "b")
    ]
    one_hop_min = aggregate_by(
        edges, ["b"], F.min(least(*hashed_endpoints)).alias("lowest")
    )
    representative = F.min("lowest")["node"].alias("leader")
    return aggregate_by(
        skew_safe_join(edges, one_hop_min, ["b"]), ["a"], representative
    )


def _relabel_with_representatives(
    df: DataFrame, representatives: DataFrame, node_col: str
) -> DataFrame:
    joined = skew_safe_join(
        df, representatives.withColumnRenamed("a", node_col), [node_col], "left"
    )
    return joined.withColumn(node_col, coalesce("leader", node_col)).drop("leader")

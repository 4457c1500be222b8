"""Fixed-point solver for the steady state of a damped flow on a graph: ``x = inflow + M x``.

Plain iteration needs well over a hundred iterations when the graph has cycles. Reduced rank
extrapolation estimates the limit much earlier as a weighted mean of a few snapshots, with weights
that minimize the norm of their combined successive differences. Vectors and edges stay distributed;
only the weights are computed on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playgauge.functions.statistics import weighted_sum
from playgauge.plans.joins import create_local_table, skew_safe_join
from playgauge.plans.least_squares import compute_triangular_factor
from playgauge.plans.scratch import ScratchDir

_SOURCE_NODE = -(2**63)
_PASSES_PER_SNAPSHOT = 8
_SNAPSHOTS_PER_CHECK = 3
_MAX_SNAPSHOTS = 12
_MAX_CHECKS = 200


def compute_steady_state_flow(
    inflow: DataFrame, edges: DataFrame, scratch: ScratchDir, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the total ``flow`` through each ``node``, given its external inflow.

    Each edge transfers the fraction ``share`` of the flow at ``node`` to ``target``. Every cycle
    must lose some flow for the iteration to converge. The result is backed by files in ``scratch``.
    """
    # Model the inflow as edges from a source node with a constant flow of 1, so each iteration is
    # one join and one aggregation.
    source_node = create_local_table(
        inflow.sparkSession, [(_SOURCE_NODE, 1.0)], "node bigint, flow double"
    )
    initial_flow = inflow.union(source_node)
    edges = scratch.save(
        edges.union(initial_flow.select(lit(_SOURCE_NODE), "node", "flow"))
    )
    snapshots = [initial_flow]
    for _ in range(_MAX_CHECKS):
        for _ in range(_SNAPSHOTS_PER_CHECK):
            snapshots.append(scratch.save(_iterate(snapshots[-1], edges)))
        steady_state, residual = _extrapolate(snapshots[-_MAX_SNAPSHOTS:])
        if residual <= tolerance:
            return steady_state.filter(col("node") != _SOURCE_NODE)
    raise ArithmeticError("the flow does not settle; some loop loses too little of it")


def _iterate(flow: DataFrame, edges: DataFrame) -> DataFrame:
    target = col("target").alias("node")
    incoming_flow = F.sum(col("share") * col("flow")).alias("flow")
    for _ in range(_PASSES_PER_SNAPSHOT):
        flow = skew_safe_join(edges, flow, ["node"]).groupBy(target).agg(incoming_flow)
    return flow


def _extrapolate(snapshots: Sequence[DataFrame]) -> tuple[DataFrame, float]:
    """Return the extrapolated fixed point and its relative residual."""
    snapshot_cols = [f"snapshot_{index}" for index in range(len(snapshots))]
    labelled = (
        flow.withColumn("name", lit(name))
        for name, flow in zip(snapshot_cols, snapshots)
    )
    pivoted = (
        reduce(DataFrame.union, labelled)
        .groupBy("node")
        .pivot("name", snapshot_cols)
        .sum("flow")
    )
    columns = [
        *(col(curr) - col(prev) for prev, curr in pairwise(snapshot_cols)),
        snapshot_cols[-1],
    ]
    r = compute_triangular_factor(pivoted, columns).r

    earlier_deltas, latest_delta = r[:, :-2], r[:, -2]
    weights = np.linalg.lstsq(latest_delta[:, None] - earlier_deltas, latest_delta)[0]
    weights = np.append(weights, 1 - weights.sum())
    residual = np.linalg.norm(r[:, :-1] @ weights) / (np.linalg.norm(r[:, -1]) or 1.0)
    return (
        pivoted.select(
            "node", weighted_sum(dict(zip(snapshot_cols[1:], weights))).alias("flow")
        ),
        residual,
    )

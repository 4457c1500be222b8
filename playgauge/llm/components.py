"""Connected components for the near-duplicate operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from playgauge.llm.tasks import ship_package
from playgauge.plans.components import connected_components
from playgauge.plans.joins import skew_safe_join
from playgauge.plans.scratch import ScratchDir

# Number of edges that a single task processes in memory at a time.
TASK_LINKS = 500_000


def find_local_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of edges ``(a, b)`` and the minimum node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = endpoints[: len(a)], endpoints[len(a) :], np.arange(len(nodes))
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    return nodes, nodes[root]


def with_component_ids(
    nodes_df: DataFrame, edges_df: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` reachable from each ``node`` via edges ``(a, b)``.

    Nodes must be distinct 64-bit integers. Isolated nodes get their own ``first_id``. The returned
    DataFrame reads from ``scratch``.
    """
    components_df = _find_connected_components(edges_df, scratch)
    min_id = F.min("first_id").alias("smallest")
    min_ids_df = nodes_df.join(components_df, "node").groupBy("component").agg(min_id)
    labeled_df = nodes_df.join(
        skew_safe_join(components_df, min_ids_df, ["component"]), "node", "left"
    )
    return labeled_df.select(
        *nodes_df.columns, coalesce("smallest", "first_id").alias("component_id")
    )


def _find_connected_components(edges_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each node in the edge list to its connected component.

    Each task first reduces its edges to a spanning forest, which removes most edges of a dense
    component. The rest are resolved in a single task if they fit, or by distributed contraction.
    """
    ship_package(edges_df.sparkSession)
    forests_df = scratch.save(
        edges_df.select("a", "b").mapInArrow(
            _reduce_to_spanning_forest, "a bigint, b bigint"
        )
    )
    if forests_df.count() > TASK_LINKS:
        return scratch.save(connected_components(forests_df, scratch))
    merged_df = forests_df.coalesce(1).mapInArrow(
        _reduce_to_spanning_forest, "a bigint, b bigint"
    )
    return scratch.save(merged_df.toDF("node", "component"))


def _reduce_to_spanning_forest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_forest(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b = (column.to_numpy() for column in pa.concat_batches(buffer).columns)
        return pa.record_batch(list(find_local_components(a, b)), ["a", "b"])

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > TASK_LINKS:
            yield build_forest(buffer)
            buffer = []
    if buffer:
        yield build_forest(buffer)

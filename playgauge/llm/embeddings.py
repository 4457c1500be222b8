"""Exact search for near-duplicate embeddings using tiled comparison along principal axes.

Unit vectors are rotated so that the leading dimensions carry the most energy. Each tile of pairs
accumulates its dot products a few dimensions at a time. The contribution of the remaining
dimensions is bounded by the product of the two suffix norms, so a vector is pruned as soon as none
of its pairs can reach the threshold. Blocks that are too far apart on the first axis are never
compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from playgauge.llm.components import find_local_components, with_component_ids
from playgauge.llm.tasks import ship_package
from playgauge.plans.joins import skew_safe_join
from playgauge.plans.ranking import with_distributed_rank
from playgauge.plans.scratch import ScratchDir, materialize
from playgauge.session import get_shuffle_partitions

_GROUP_KEY = ["label", "width"]
_PANEL_ROWS = 512
_STEP_DIMENSIONS = 16
_BLOCK_VALUES = 2_000_000
# Bounds use single precision and are relaxed at every step by more than the rounding error, so
# pruning causes no false negatives. Candidate pairs are then verified in double precision.
_BOUND_TOLERANCE = 1e-5


def find_embedding_groups(
    embeddings_df: DataFrame, threshold: float = 0.98, block_rows: int | None = None
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links`` and ``component_id`` (its component's minimum ID).

    Two rows are linked if they have the same non-null ``label``, the same vector dimension, and a
    cosine similarity of at least ``threshold`` in double precision. An ``embedding`` that is null,
    empty or all zeros, or contains a null or non-finite value, has no links. Duplicate rows are
    preserved and link to each other. Rows with null IDs can be linked, but are ignored when
    choosing the component ID.

    Identical vectors are deduplicated before comparison. Each label's distinct vectors are split
    into blocks of ``block_rows``, and a task holds two blocks at a time regardless of label size.
    A block is shuffled once for each block it is compared with, so by default blocks are as large
    as memory allows while still giving a large label enough tiles to keep the cluster busy.
    """
    if not -1 <= threshold <= 1 or (block_rows is not None and block_rows < 1):
        raise ValueError("the threshold must be a cosine, and a block needs a row")
    spark = embeddings_df.sparkSession
    ship_package(spark)
    df = embeddings_df.select("vec_id", "label", col("embedding").alias("vector"))
    # Join results back to the input rows on a 128-bit digest to avoid shuffling the vectors.
    digest = array(xxhash64("label", "vector"), xxhash64("vector", "label"))
    valid_df = df.filter(_is_valid_embedding()).withColumn("digest", digest)

    with ScratchDir(spark, "embeddings") as scratch:
        distinct_df = valid_df.groupBy("digest", "label", "vector").agg(
            count("*").alias("copies"), F.min("vec_id").alias("first_id")
        )
        node_cols = {"node": monotonically_increasing_id(), "width": size("vector")}
        nodes_df = scratch.save(distinct_df.withColumns(node_cols))
        edges_df = scratch.save(
            _compare_embeddings(nodes_df.drop("digest"), threshold, block_rows, scratch)
        )
        degrees_df = edges_df.groupBy(col("a").alias("node")).agg(
            F.sum("partners").alias("partners")
        )
        n_links = (col("copies") - 1 + coalesce("partners", lit(0))).alias("n_links")
        groups_df = with_component_ids(nodes_df, edges_df, scratch).join(
            degrees_df, "node", "left"
        )
        groups_df = materialize(
            groups_df.select("digest", n_links, "component_id"), "groups"
        )

    invalid_df = df.filter(~_is_valid_embedding()).select("vec_id", lit(0), "vec_id")
    grouped_df = skew_safe_join(valid_df, groups_df, ["digest"]).select(
        "vec_id", "n_links", "component_id"
    )
    return grouped_df.union(invalid_df)


class VectorPanel(NamedTuple):
    """A batch of vectors, along with their normalized and rotated form split into ``steps``.

    Each step holds a few dimensions, plus the norm of all remaining dimensions in its last column.
    """

    vectors: np.ndarray
    steps: list[np.ndarray]

    @classmethod
    def of(cls, vectors: np.ndarray, axes: np.ndarray) -> VectorPanel:
        rotated, steps = _l2_normalize(vectors) @ axes, []
        for start in range(0, len(axes), _STEP_DIMENSIONS):
            head, tail = np.hsplit(rotated[:, start:], [_STEP_DIMENSIONS])
            steps.append(
                np.column_stack([head, np.linalg.norm(tail, axis=1)]).astype(np.float32)
            )
        return cls(vectors, steps)


def find_candidate_vectors(
    left: VectorPanel, right: VectorPanel, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the vectors in each panel that survive upper-bound pruning at every step."""
    rows = np.arange(len(left.vectors))
    columns = np.arange(len(right.vectors))
    partial_products = None
    for step_number, (left_step, right_step) in enumerate(
        zip(left.steps, right.steps), 1
    ):
        upper_bounds = left_step[rows] @ right_step[columns].T
        if partial_products is not None:
            upper_bounds += partial_products
        is_candidate = upper_bounds >= threshold - step_number * _BOUND_TOLERANCE
        row_mask = is_candidate.any(1)
        column_mask = is_candidate.any(0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        if not len(rows):
            break
        suffix_bounds = np.outer(left_step[rows, -1], right_step[columns, -1])
        partial_products = upper_bounds[np.ix_(row_mask, column_mask)] - suffix_bounds
    return rows, columns


def _is_valid_embedding() -> Column:
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("vector", lambda value: value != 0)
    return coalesce(col("label").isNotNull() & is_finite & is_nonzero, lit(False))


def _compare_embeddings(
    nodes_df: DataFrame, threshold: float, block_rows: int | None, scratch: ScratchDir
) -> DataFrame:
    """Return each linked node ``a`` per tile, with its link count ``partners`` and local root ``b``."""
    node_count, width = nodes_df.agg(
        count("*"), coalesce(F.max("width"), lit(1))
    ).first()
    axes = _compute_principal_axes(nodes_df, width)
    if block_rows is None:
        # Choose the block count so that a label with a third of the blocks yields one tile per core.
        block_count = 3 * math.isqrt(
            2 * nodes_df.sparkSession.sparkContext.defaultParallelism
        )
        block_rows = min(
            max(node_count // block_count, _PANEL_ROWS),
            math.ceil(_BLOCK_VALUES / width),
        )

    def project_onto_first_axis(vectors: pa.Array) -> pa.Array:
        return pa.array(
            _l2_normalize(_to_scaled_matrix(vectors, len(axes))) @ axes[:, 0]
        )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, axes, threshold)

    projection = arrow_udf(project_onto_first_axis, "double")("vector").alias("lead")
    ranked_df = with_distributed_rank(
        nodes_df.select(*_GROUP_KEY, "node", projection),
        _GROUP_KEY,
        ["lead", "node"],
        scratch,
    )
    node_blocks_df = scratch.save(
        ranked_df.withColumn("block", ceil(col("rank") / block_rows))
    )
    members_df = nodes_df.join(node_blocks_df.select("node", "block"), "node")
    tile_key = [*_GROUP_KEY, "first_block", "second_block"]
    return (
        skew_safe_join(
            members_df, _assign_tiles(node_blocks_df, threshold), [*_GROUP_KEY, "block"]
        )
        # Tiles are small but compute-heavy, so prevent AQE from coalescing their partitions by size.
        .repartition(get_shuffle_partitions(nodes_df.sparkSession), *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(compare, "a bigint, b bigint, partners bigint")
    )


def _compute_principal_axes(nodes_df: DataFrame, width: int) -> np.ndarray:
    """Return the principal axes of the unit vectors as columns, in descending order of energy.

    The data is not centered, so cosine similarities are preserved.
    """

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            unit_vectors = _l2_normalize(_to_scaled_matrix(batch["vector"], width))
            total += unit_vectors.T @ unit_vectors
        flat_indices = np.flatnonzero(np.tril(total))
        yield pa.record_batch(
            [flat_indices, total.flat[flat_indices]], ["cell", "value"]
        )

    partial_sums_df = nodes_df.select("vector").mapInArrow(
        compute_second_moments, "cell bigint, value double"
    )
    sums = partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    moments = np.zeros((width, width))
    moments.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return np.linalg.eigh(moments).eigenvectors[:, ::-1].copy()


def _assign_tiles(node_blocks_df: DataFrame, threshold: float) -> DataFrame:
    """Pair each block with itself and with every block close enough on the first axis to match."""
    max_gap = math.sqrt(2 * (1 - threshold + _BOUND_TOLERANCE))
    range_aggs = F.min("lead").alias("low"), F.max("lead").alias("high")
    blocks_df = node_blocks_df.groupBy(*_GROUP_KEY, "block").agg(*range_aggs)
    other_blocks_df = blocks_df.toDF(*_GROUP_KEY, "other", "other_low", "other_high")
    gap = greatest(col("other_low") - col("high"), col("low") - col("other_high"))
    return (
        skew_safe_join(blocks_df, other_blocks_df, _GROUP_KEY)
        .filter(gap <= max_gap)
        .select(
            *_GROUP_KEY,
            "block",
            least("block", "other").alias("first_block"),
            greatest("block", "other").alias("second_block"),
        )
    )


def _compare_tile(tile: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Count a tile's links and reduce them to a spanning forest, one panel pair at a time.

    The full edge list never leaves the task.
    """
    tile = tile.sort_by("node")
    vectors = _to_scaled_matrix(tile["vector"].combine_chunks(), len(axes))
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = np.zeros(len(tile), np.int64)
    root = np.arange(len(tile))
    for a, b in _find_similar_pairs(vectors, tile["block"].to_numpy(), axes, threshold):
        np.add.at(degrees, a, copies[b])
        np.add.at(degrees, b, copies[a])
        roots_differ = root[a] != root[b]
        old_roots, new_roots = find_local_components(
            root[a[roots_differ]], root[b[roots_differ]]
        )
        root[old_roots] = new_roots
        root = root[root]
    return pa.table({"a": nodes, "b": nodes[root], "partners": degrees}).filter(
        degrees > 0
    )


def _find_similar_pairs(
    vectors: np.ndarray, block_ids: np.ndarray, axes: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of similar pairs across two blocks, or within the block if there is only one."""
    order = np.argsort(_l2_normalize(vectors) @ axes[:, 0])

    def build_panels(block_id: int) -> list[tuple[np.ndarray, VectorPanel]]:
        member_indices = order[block_ids[order] == block_id]
        chunks = np.array_split(
            member_indices, math.ceil(len(member_indices) / _PANEL_ROWS)
        )
        return [(indices, VectorPanel.of(vectors[indices], axes)) for indices in chunks]

    block_panels = [build_panels(block_id) for block_id in np.unique(block_ids)]
    panel_pairs = (
        product(*block_panels)
        if len(block_panels) == 2
        else combinations_with_replacement(block_panels[0], 2)
    )
    for (left_indices, left), (right_indices, right) in panel_pairs:
        rows, columns = find_candidate_vectors(left, right, threshold)
        if len(rows):
            is_similar = (
                _cosine_similarities(left.vectors[rows], right.vectors[columns])
                >= threshold
            )
            if left is right:
                is_similar &= rows[:, None] < columns
            row, column = np.nonzero(is_similar)
            yield left_indices[rows[row]], right_indices[columns[column]]


def _to_scaled_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack vectors as zero-padded rows, each scaled by a power of 2 to avoid overflow when squared."""
    matrix = np.zeros((len(vectors), width))
    value_mask = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[value_mask] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )

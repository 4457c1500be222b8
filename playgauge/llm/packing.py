"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Let ``N(g)`` be the number of open sequences with a gap (remaining capacity) of exactly ``g``
tokens. Each chunk is placed so as to minimise the sum of ``N(g) ** 2``. This keeps a wide range of
gap sizes available, so later chunks are likely to find an exact fit.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from playgauge.llm.tasks import map_partitions_to_rows, ship_package, sanitize_text
from playgauge.llm.tokens import broadcast_vocabulary, worker_encoder
from playgauge.plans.ranking import with_distributed_rank
from playgauge.plans.scratch import ScratchDir, materialize

DEFAULT_SEQUENCE_LENGTH = 2048

_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_NO_SEQUENCE = 1 << 40


def pack_sum_of_squares(
    lengths: Iterable[int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield the sequence index and offset for each chunk length, packing in input order.

    A new sequence is opened only if the chunk fits in no open one. Ties go to the smallest gap.
    """
    open_by_gap: dict[int, list[int]] = defaultdict(list)
    # Change in the sum of squares when a sequence is removed from, or added to, each gap's bucket.
    remove_cost = np.full(capacity + 1, _NO_SEQUENCE)
    add_cost = np.ones(capacity + 1, np.int64)
    remove_cost[capacity], add_cost[0] = _NO_SEQUENCE // 2, 0
    num_sequences = 0

    def update_costs(gap: int) -> None:
        count = len(open_by_gap[gap])
        remove_cost[gap], add_cost[gap] = (
            1 - 2 * count if count else _NO_SEQUENCE
        ), 2 * count + 1

    for length in lengths:
        if length is None or not 0 < length <= capacity:
            raise ValueError(
                f"a piece must have from 1 to {capacity} tokens, not {length}"
            )
        gap = length + int(np.argmin(remove_cost[length:] + add_cost[:-length]))
        if gap == capacity:
            sequence_index = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_index = open_by_gap[gap].pop()
            update_costs(gap)
        if gap > length:
            open_by_gap[gap - length].append(sequence_index)
            update_costs(gap - length)
        yield sequence_index, capacity - gap


def chunk_documents(
    docs: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    end_id: int = 0,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize each document and split it into chunks if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``ids``
    (little-endian 32-bit integers). Only a document's first chunk can be shorter than ``capacity``.
    Null or empty text produces one chunk containing only ``end_id``. Rows with duplicate or null
    ids are chunked independently.
    """
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, vocabulary)

    def generate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            encoded = worker_encoder(vocab_broadcast.value).encode(
                batch["text"], end_id
            )
            for doc_id, token_ids in zip(batch["doc_id"].to_pylist(), encoded):
                boundaries = [0, *reversed(range(len(token_ids), 0, -capacity))]
                for chunk_index, (start, stop) in enumerate(pairwise(boundaries)):
                    yield doc_id, chunk_index, start, stop - start, token_ids[
                        start:stop
                    ].tobytes()

    texts_df = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return map_partitions_to_rows(texts_df, generate_chunks, _CHUNK_SCHEMA)


def pack_chunks(
    chunks: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH, pool_size: int = 50_000
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, contiguously within each sequence.

    Chunks are sorted by descending ``length``, then ``doc_id`` and ``piece``, and distributed
    round-robin across pools of at most ``pool_size``. All pools therefore have the same length
    distribution, and packing them in separate tasks costs about one extra sequence per pool. The
    layout is independent of input partitioning and is computed without shuffling token ids.
    """
    spark = chunks.sparkSession
    ship_package(spark)
    rows_df = chunks.drop("sequence_id", "offset").select(struct("*").alias("row"))
    indexed_df = materialize(
        rows_df.withColumn("number", monotonically_increasing_id()), "pieces"
    )
    pool_count = max(1, math.ceil(indexed_df.count() / pool_size))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("rank")
        local_ids, offsets = np.array(
            [*pack_sum_of_squares(pool["length"].to_pylist(), capacity)]
        ).T
        sequence_ids = local_ids * pool_count + pool["pool"].to_numpy()
        return pa.table(
            {"number": pool["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    with ScratchDir(spark, "packing") as scratch:
        lengths_df = indexed_df.select(
            "number", "row.length", "row.doc_id", "row.piece"
        )
        assignments_df = (
            with_distributed_rank(
                lengths_df, [], [desc("length"), "doc_id", "piece", "number"], scratch
            )
            .select(
                "number",
                "length",
                "rank",
                ((col("rank") - 1) % pool_count).alias("pool"),
            )
            .groupBy("pool")
            .applyInArrow(pack_pool, "number bigint, sequence_id bigint, offset bigint")
        )
        assignments_df = materialize(assignments_df, "places")
    # A shuffle hash join built on the small side avoids sorting the rows that hold the token ids.
    packed_df = indexed_df.join(assignments_df.hint("shuffle_hash"), "number")
    return packed_df.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids``, with ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )

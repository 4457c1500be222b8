"""Test sequence packing against a brute-force sum-of-squares rule and the input tokens."""

import math
import random
import zlib
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playgauge.llm import packing, queries
from playgauge.plans.joins import create_local_table
from tests.llm.support import (
    id_bytes,
    reference_token_ids,
    edge_case_texts,
    read_rows,
    texts_table,
)
from tests.support import assert_same_rows, group_values_by_key


def expected_pieces(texts, capacity):
    for doc_id, text in texts:
        token_ids = reference_token_ids(text, 0)
        start = 0
        chunk_index = 0
        while start < len(token_ids):
            length = (len(token_ids) - start) % capacity or capacity
            yield doc_id, chunk_index, start, length, id_bytes(
                token_ids[start : start + length]
            )
            start = start + length
            chunk_index = chunk_index + 1


def validate_and_count_excess_sequences(rows, capacity):
    """Assert that no sequence has gaps or overflows; return the count above the lower bound."""
    sequences = group_values_by_key(
        (row.sequence_id, (row.offset, row.length)) for row in rows
    )
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences) - math.ceil(sum(row.length for row in rows) / capacity)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 12), min_size=20, max_size=80))
def test_chunk_placement_minimises_sum_of_squares(lengths):
    gaps = []

    def placement_cost(candidate, length):
        gap_counts = Counter(
            gap - length * (i == candidate) for i, gap in enumerate(gaps)
        )
        return (
            sum(count**2 for gap, count in gap_counts.items() if gap),
            gaps[candidate],
        )

    for length, (sequence, offset) in zip(
        lengths, packing.pack_sum_of_squares(lengths, 12)
    ):
        feasible_costs = [
            placement_cost(i, length) for i, gap in enumerate(gaps) if gap >= length
        ]
        if feasible_costs:
            assert placement_cost(sequence, length) == min(feasible_costs)
        else:
            assert sequence == len(gaps)
            gaps.append(12)
        assert offset == 12 - gaps[sequence] <= 12 - length
        gaps[sequence] -= length


@pytest.mark.parametrize("length", [None, 0, 13])
def test_rejects_invalid_lengths(length):
    with pytest.raises(ValueError, match="from 1 to 12"):
        list(packing.pack_sum_of_squares([length], 12))


def test_packs_all_tokens_near_optimally(spark, corpus):
    rows = queries.packed_pieces(spark, corpus).collect()
    chunks = expected_pieces(read_rows(corpus, "documents", "doc_id", "text"), 2048)
    assert_same_rows(
        (row[:5] for row in rows), [(*row[:4], zlib.crc32(row[4])) for row in chunks]
    )
    assert validate_and_count_excess_sequences(rows, 2048) <= 2


def test_pooled_packing_is_efficient_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [(doc_id, 0, rng.randint(1, 70), "old", "old") for doc_id in range(3000)]
    schema = "doc_id int, piece int, length int, offset string, row string"
    chunks_df = create_local_table(spark, rows, schema)
    packed_rows = packing.pack_chunks(chunks_df, 100, pool_size=500).collect()
    assert validate_and_count_excess_sequences(packed_rows, 100) <= 0.01 * len(rows)
    assert {row.row for row in packed_rows} == {"old"}
    assert_same_rows(
        packing.pack_chunks(chunks_df.repartition(5), 100, pool_size=500), packed_rows
    )


def test_assembled_sequences_contain_their_assigned_chunks(spark):
    chunks_df = packing.chunk_documents(
        texts_table(spark, edge_case_texts()), capacity=64
    )
    packed_df = packing.pack_chunks(chunks_df, capacity=64)
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    actual = []
    for row in packed_df.collect():
        sequence = sequences[row.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
        actual.append(
            (*row[:4], sequence.ids[4 * row.offset : 4 * (row.offset + row.length)])
        )
    assert_same_rows(actual, expected_pieces(edge_case_texts(), 64))

"""Test Hilbert curve indexing, shard balance and data skipping."""

import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, format_string, lit, when

from playgauge.llm import queries, sharding
from tests.llm.support import read_rows, texts_table, with_conflicting_columns
from tests.support import assert_same_rows, group_values_by_key


def assert_sorted_by_curve_index(rows):
    for slots in group_values_by_key((row.shard, row.slot) for row in rows).values():
        assert sorted(slots) == list(range(len(slots)))
    curve_indices = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert curve_indices == sorted(curve_indices)


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    indices = sharding.hilbert_index(cells, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(1) == 1).all()


def test_shards_are_balanced_by_byte_size(spark, corpus):
    rows = queries.hilbert_shards(spark, corpus).collect()
    texts = read_rows(corpus, "documents", "doc_id", "text")
    encoded_texts = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes")
        for doc_id, text in encoded_texts
    ]
    assert_same_rows((row[:4] for row in rows), expected)
    assert_sorted_by_curve_index(rows)

    shard_sizes = np.bincount(
        np.array([row.shard for row in rows], int), [row.size for row in rows], 40
    )
    assert len(shard_sizes) == 40
    assert np.abs(shard_sizes - shard_sizes.mean()).max() <= max(
        (row.size for row in rows), default=0
    )


def test_skewed_keys_are_spread_across_tasks_and_shards(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    skewed_key = when(col("id") % 3 > 0, col("id"))
    skewed_df = spark.range(3001, numPartitions=8).select(
        skewed_key.alias("x"), (-skewed_key).alias("y")
    )
    rows = sharding.assign_shards(
        with_conflicting_columns(skewed_df), ["x", "y"], 7
    ).collect()
    assert sorted(Counter(row.shard for row in rows).values()) == [428] * 2 + [429] * 5
    assert_sorted_by_curve_index(rows)
    assert {(row.position, row["a.b"]) for row in rows} == {("extra", "extra")}


def test_range_filter_on_any_dimension_skips_most_shards(spark, tmp_path):
    size = F.pow(lit(2), col("id") % 32)
    host = floor(col("id") / 32)
    grid_df = spark.range(1024).select(
        size.alias("size"),
        format_string("https://example.com/%02d", host).alias("host"),
    )
    dimensions = grid_df.columns
    sharding.write_shards(
        sharding.assign_shards(grid_df, dimensions, 16), dimensions, str(tmp_path)
    )

    host_range = ("https://example.com/08", "https://example.com/15")
    for column, (low, high) in {"size": (1, 128), "host": host_range}.items():
        filtered_df = sharding.read_shards(spark, str(tmp_path), {column: (low, high)})
        assert_same_rows(
            filtered_df.select(dimensions),
            grid_df.filter(col(column).between(low, high)),
        )
        shard_bounds = [
            row[column]
            for row in spark.read.parquet(str(tmp_path / "bounds")).collect()
        ]
        assert (
            sum(bounds.low <= high and bounds.high >= low for bounds in shard_bounds)
            == 4
        )


def test_empty_dataframe_round_trips(spark, tmp_path):
    sharded_df = sharding.assign_shards(texts_table(spark, []), ["text"], 3)
    sharding.write_shards(sharded_df, ["text"], str(tmp_path))
    assert (
        sharding.read_shards(spark, str(tmp_path), {"text": ("a", "z")}).collect() == []
    )

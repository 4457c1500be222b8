"""Test SimHash fingerprints, Golay LSH keys and duplicate groups against all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from playgauge.llm import components, golay, queries, simhash, tasks
from playgauge.plans.joins import create_local_table
from tests.llm.support import (
    brute_force_components,
    edge_case_texts,
    generate_prose,
    read_rows,
    texts_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^ \t-\r]+", lowercased)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(0)
    return sum(1 << bit for bit in range(64) if bit_counts[bit] > len(hashes) / 2)


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_simhash_groups_match_brute_force(spark, corpus):
    rows = read_rows(corpus, "documents", "doc_id", "text")
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    groups = brute_force_components(
        ids, lambda a, b: distance(fingerprints[a], fingerprints[b]) <= 2
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, (_, group_id) in zip(ids, fingerprints, groups)
    ]
    assert_same_rows(queries.simhash_groups(spark, corpus), expected)


def test_shingles_span_text_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(tasks, "_STRETCH_CHARS", 1)
    for text in ["", "a b", "a  b c ", generate_prose(0)]:
        assert simhash.fingerprint(text) % 2**64 == reference_fingerprint(text)


def test_golay_code_is_perfect_and_words_have_one_or_six_indices():
    words = np.random.default_rng(0).integers(1 << 23, size=5000)
    indices = golay.get_neighbour_indices(words)
    assert {len(set(row)) for row in indices} == {1, 6}
    low_weight_words = np.array(golay.flips(23, 4))
    decodes_to_zero = golay.get_neighbour_indices(low_weight_words)[:, 0] == 0
    assert (decodes_to_zero == (np.bitwise_count(low_weight_words) <= 3)).all()


@pytest.mark.parametrize("limit", range(simhash.MAX_DISTANCE + 1))
def test_similar_fingerprints_always_share_an_lsh_key(limit):
    rng = np.random.default_rng(limit)
    masks = np.array(golay.flips(64, limit), np.uint64).view(np.int64)
    masks = np.resize(rng.permutation(masks), 20_000)
    fingerprints = rng.integers(-(2**63), 2**63, len(masks))
    keys = golay.compute_lsh_keys(fingerprints, limit)
    neighbour_keys = golay.compute_lsh_keys(fingerprints ^ masks, limit)
    assert not any(
        map(set.isdisjoint, map(set, keys.tolist()), neighbour_keys.tolist())
    )


def test_unrelated_fingerprints_rarely_share_an_lsh_key():
    keys = golay.compute_lsh_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, 50_000), 2
    )
    flattened_keys = [key for row in keys.tolist() for key in set(row)]
    assert len(flattened_keys) - len(set(flattened_keys)) < 50


@pytest.mark.parametrize(
    ("limit", "crowd_size", "task_links"),
    [(2, 1000, 10**6), (2, 1, 10**6), (3, 4, 20), (1, 1, 10**6)],
)
def test_groups_dense_cluster_and_chain_on_every_code_path(
    spark, scratch, monkeypatch, limit, crowd_size, task_links
):
    monkeypatch.setattr(simhash, "CROWD_SIZE", crowd_size)
    monkeypatch.setattr(components, "TASK_LINKS", task_links)
    rng = random.Random(limit)
    varying_bits = [1 << bit for bit in range(0, 63, 3)]
    cluster = {sum(rng.sample(varying_bits, rng.randint(0, 8))) for _ in range(400)}
    chain = {-1 << bit for bit in range(0, 40, limit)}
    fingerprints = sorted(cluster | chain)
    nodes_df = create_local_table(
        spark, list(enumerate(fingerprints)), "first_id bigint, node bigint"
    )

    edges_df = scratch.save(simhash.link_similar_fingerprints(nodes_df, limit, scratch))

    assert all(distance(*edge) <= limit for edge in edges_df.collect())
    ids = range(len(fingerprints))
    groups = brute_force_components(
        ids, lambda a, b: distance(fingerprints[a], fingerprints[b]) <= limit
    )
    assert_same_rows(
        components.with_component_ids(nodes_df, edges_df, scratch).drop("node"),
        [(node_id, group_id) for node_id, (_, group_id) in enumerate(groups)],
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    near_duplicates = [
        (31, generate_prose(30, 3000)),
        (30, generate_prose(30, 3000) + " More."),
        (None, generate_prose(30, 3000)),
    ]
    docs_df = with_conflicting_columns(
        texts_table(spark, [*edge_case_texts(), *near_duplicates])
    )

    deduplicated_df = simhash.drop_near_duplicates(docs_df)

    assert deduplicated_df.dtypes == docs_df.dtypes
    rows = deduplicated_df.collect()
    assert set(rows) <= set(docs_df.collect())
    assert_same_rows(
        (row[:1] for row in rows), zip([1, 4, 5, 6, 7, 8, 10, 10, None, -(2**62), 30])
    )
    fingerprints = [reference_fingerprint(row.text) for row in rows]
    assert all(distance(*pair) > 2 for pair in combinations(fingerprints, 2))

"""Test near-duplicate embedding detection against all-pairs cosine similarity."""

import math

import numpy as np
import pytest

from playgauge.llm import embeddings, queries
from playgauge.plans.joins import create_local_table
from tests.llm.support import brute_force_components, read_rows
from tests.support import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_cosine_components(rows, threshold=0.98):
    def normalise(vector):
        vector = np.array(vector or [], float)
        return (
            vector / math.hypot(*vector)
            if np.isfinite(vector).all() and vector.any()
            else None
        )

    unit_vectors = [normalise(vector) for _, vector, _ in rows]
    blocking_keys = [
        None if unit_vector is None or label is None else (label, len(unit_vector))
        for (_, _, label), unit_vector in zip(rows, unit_vectors)
    ]

    def are_linked(a, b):
        return (
            blocking_keys[a] is not None
            and blocking_keys[a] == blocking_keys[b]
            and unit_vectors[a] @ unit_vectors[b] >= threshold
        )

    ids = [row[0] for row in rows]
    return [
        (vec_id, *result)
        for vec_id, result in zip(ids, brute_force_components(ids, are_linked))
    ]


def test_embedding_duplicates_match_brute_force(spark, corpus):
    expected = brute_force_cosine_components(
        read_rows(corpus, "embeddings", "vec_id", "embedding", "label")
    )
    assert_same_rows(
        queries.embedding_duplicates(spark, corpus),
        [(*row, row[0] == row[2]) for row in expected],
    )


@pytest.mark.parametrize("block_rows", [37, None, 4096])
def test_groups_borderline_clusters_chains_and_exact_duplicates(spark, block_rows):
    rng = np.random.default_rng(0)
    scales = 0.9 ** np.arange(40)
    centres = np.repeat(rng.normal(size=(30, 40)), 20, axis=0)
    clusters = (centres + 0.15 * rng.normal(size=centres.shape)) * scales
    chain = np.zeros((25, 40))
    chain[:, 0], chain[:, 39] = np.cos(0.15 * np.arange(25)), np.sin(
        0.15 * np.arange(25)
    )
    vectors = np.vstack(
        [clusters, chain, np.repeat(clusters[:1], 300, axis=0)]
    ).tolist()
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector, int(vec_id % 10 == 0)) for vec_id, vector in zip(ids, vectors)
    ]

    groups_df = embeddings.find_embedding_groups(
        create_local_table(spark, rows, SCHEMA), block_rows=block_rows
    )

    expected = brute_force_cosine_components(rows)
    assert len({degree for _, degree, _ in expected}) > 10
    assert_same_rows(groups_df, expected)


def test_handles_invalid_and_extreme_vectors(spark):
    invalid = [None, [], [0.0, -0.0], [1, None], [1, math.nan], [1, math.inf]]
    similar = [[1, 0.0], [1, -0.0], [1e-300, 0], [1e300, 1e298]]
    vectors = [*invalid, *invalid, [1, 0, 0], [-1, 0], *similar]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    assert_same_rows(
        embeddings.find_embedding_groups(create_local_table(spark, rows, SCHEMA)),
        [(vec_id, 0, vec_id) for vec_id in range(14)]
        + [(vec_id, 3, 14) for vec_id in range(14, 18)],
    )


def test_prunes_dissimilar_vectors_before_reading_trailing_dimensions():
    left, right = np.random.default_rng(0).normal(size=(2, 200, 64))
    right[7] = left[3] + 0.01
    panels = [embeddings.VectorPanel.of(side, np.eye(64)) for side in (left, right)]
    # Overwrite the trailing dimensions so that every pair would look similar unless pruned early.
    for panel, match_index in zip(panels, (3, 7)):
        for step in panel.steps[2:]:
            step[np.arange(200) != match_index] = 1
    rows, columns = embeddings.find_candidate_vectors(*panels, 0.98)
    assert (rows.tolist(), columns.tolist()) == ([3], [7])

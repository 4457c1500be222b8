"""Tests for the reusable query plan helpers, checked against brute-force results."""

import random
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations, product
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, when

from playgauge.plans import months
from playgauge.plans.components import connected_components
from playgauge.plans.concurrency import run_concurrently
from playgauge.plans.fixed_point import compute_steady_state_flow
from playgauge.plans.histograms import histogram, quantile, wide_histogram
from playgauge.plans.joins import create_local_table
from playgauge.plans.least_squares import compute_triangular_factor
from playgauge.plans.pairs import generate_bipartite_pairs, count_shared_users
from playgauge.plans.ranking import renumber_consecutively, with_distributed_rank
from playgauge.plans.scratch import (
    ScratchDir,
    materialize,
    passing_results,
    get_checkpoint_dir,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("block_size", [3, 1000])
def test_count_shared_users_with_large_and_equal_sized_baskets(spark, block_size):
    rng = random.Random(1)
    users_by_game = defaultdict(set)
    for month, (user, size) in product(
        "ab", enumerate([40, 25, 25, 25, 12] + [1, 2, 4] * 8)
    ):
        for game in rng.sample(range(70), size):
            users_by_game[month, f"g{game}"].add(f"u{user}")
    rows = [
        (month, user, game)
        for (month, game), users in users_by_game.items()
        for user in users
    ]
    holdings = create_local_table(
        spark, rows, "date string, tdid string, pkgName string"
    )

    assert_same_rows(
        count_shared_users(holdings, ["date"], block_size),
        [
            (a[0], a[1], b[1], len(users_a & users_b), len(users_a), len(users_b))
            for (a, users_a), (b, users_b) in combinations(
                sorted(users_by_game.items()), 2
            )
            if a[0] == b[0] and len(users_a & users_b) >= 2
        ],
    )


def test_count_shared_users_avoids_pair_explosion_on_huge_baskets(spark):
    # Two users with 100,000 games each, three shared: a self-join would produce ten billion pairs.
    first_df, second_df = (
        spark.range(start, start + 100_000).select(
            lit(user).alias("tdid"), col("id").cast("string").alias("pkgName")
        )
        for user, start in (("first", 0), ("second", 99_997))
    )
    pairs = count_shared_users(first_df.union(second_df)).select("pkg_a", "pkg_b")
    assert_same_rows(pairs, combinations(["99997", "99998", "99999"], 2))


@pytest.mark.parametrize(
    ("lefts", "rights"), [(7, 13), (1, 100_000)], ids=["even", "lopsided"]
)
def test_bipartite_pairs_match_cartesian_product(spark, lefts, rights):
    is_left = col("id") < 0
    members = spark.range(-lefts, rights).withColumns(
        {
            "event": lit(1),
            "size": when(is_left, lefts).otherwise(rights),
            "other_size": when(is_left, rights).otherwise(lefts),
        }
    )
    pairs = generate_bipartite_pairs(members, ["event"], "id", is_left, block_size=4)
    assert_same_rows(pairs.select("a", "b"), product(range(-lefts, 0), range(rights)))


def test_connected_components_with_long_chain_star_and_self_loop(spark, scratch):
    chain = random.Random(2).sample(range(600), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 1300)),
        (2000, 2000),
    ]
    components = connected_components(
        create_local_table(spark, edges, "a bigint, b bigint"), scratch
    )
    assert Counter(row.component for row in components.collect()) == {0: 600, 1000: 301}


def test_steady_state_flow_with_cycles(spark, scratch):
    edges = [
        (0, 1, 0.4),
        (0, 3, 0.45),
        (1, 2, 0.85),
        (2, 1, 0.85),
        (3, 4, 0.85),
        (4, 5, 0.85),
    ]
    edges.append((5, 3, 0.85))
    matrix = np.zeros((7, 7))
    for node, target, share in edges:
        matrix[target, node] = share
    flow = compute_steady_state_flow(
        spark.range(7).select(col("id").alias("node"), lit(1.0).alias("flow")),
        create_local_table(spark, edges, "node bigint, target bigint, share double"),
        scratch,
    )
    assert_same_rows(flow, enumerate(np.linalg.solve(np.eye(7) - matrix, np.ones(7))))


def test_renumber_consecutively_across_ranges(spark):
    values = sorted(random.Random(3).sample(range(-500, 500), 200))
    df = create_local_table(
        spark, list(product("ab", values)), "key string, value bigint"
    )
    renumbered = renumber_consecutively(
        df.withColumn("place", col("value")), ["key"], "place", range_bits=4
    )
    expected = [
        (key, value, rank) for key in "ab" for rank, value in enumerate(values, 1)
    ]
    assert_same_rows(renumbered, expected)


def test_distributed_rank_across_multiple_partitions(spark, configure, scratch):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(500).withColumn("large", col("id") >= 20)
    assert_same_rows(
        with_distributed_rank(df, ["large"], [desc("id")], scratch).select(
            "id", "rank"
        ),
        [(value, (500 if value >= 20 else 20) - value) for value in range(500)],
    )


@pytest.mark.parametrize("count_values", [histogram, wide_histogram])
def test_histogram_quantiles_match_numpy(spark, count_values):
    values = random.Random(4).choices(range(0, 300_000, 10_000), k=42)
    probabilities = [0, 0.25, 0.5, 0.95, 1]
    df = create_local_table(
        spark, [(1, value) for value in [*values, None]], "key int, value bigint"
    )
    actual = count_values(df, ["key"], "value").select(
        *(quantile("value", p) for p in probabilities)
    )
    assert list(actual.first()) == pytest.approx(np.quantile(values, probabilities))


def test_triangular_factor_preserves_gram_matrix(spark):
    matrix = np.random.default_rng(5).normal(size=(300, 3)) * [1, 1e6, 1e-3]
    df = create_local_table(
        spark, matrix.tolist(), "a double, b double, c double"
    ).repartition(20)
    r, row_count = compute_triangular_factor(df, df.columns)
    assert row_count == 300
    np.testing.assert_allclose(r.T @ r, matrix.T @ matrix, rtol=1e-10)


def test_month_index_supports_many_labels(spark):
    labels = spark.range(20_000).select(col("id").cast("string").alias("date"))
    assert months.MonthIndex.of(labels).labels == tuple(sorted(map(str, range(20_000))))


def test_concurrent_actions_have_isolated_local_properties(spark):
    sc, barrier = spark.sparkContext, Barrier(2)

    def set_and_get_property(value):
        sc.setLocalProperty("test.owner", value)
        barrier.wait()
        return sc.getLocalProperty("test.owner")

    assert run_concurrently(
        spark, [partial(set_and_get_property, value) for value in "ab"]
    ) == ["a", "b"]


def get_first_input_file(df):
    return Path(urlsplit(df.inputFiles()[0]).path)


def test_temporary_results_from_other_threads_are_cleaned_up(spark):
    with passing_results(spark):
        (df,) = run_concurrently(spark, [lambda: materialize(spark.range(3), "test")])
        assert df.count() == 3
    assert not get_first_input_file(df).exists()
    assert get_first_input_file(materialize(spark.range(3), "test")).exists()


def test_scratch_dir_removes_only_its_own_tables(spark):
    with ScratchDir(spark, "test") as scratch:
        scratch_file = get_first_input_file(scratch.save(spark.range(3)))
        materialized_file = get_first_input_file(materialize(spark.range(3), "test"))
        assert scratch_file.exists()
    assert materialized_file.exists() and not scratch_file.exists()
    assert materialized_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_checkpoint_dir_is_required_on_a_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=sc))

"""Tests that compare sketch- and sample-based estimates with exact results."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit, sequence

from playgauge.operators import estimates, queries
from playgauge.sources.tables import read_usage
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    group_values_by_key,
    make_record,
    usage_table,
)


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_counts_are_close(pairs):
    errors = [(abs(estimate - exact), exact) for estimate, exact in pairs]
    assert all(error <= max(0.15 * exact, 3 if exact else 0) for error, exact in errors)
    assert np.mean([error <= max(0.05 * exact, 1) for error, exact in errors]) >= 0.95


def test_approx_performance_is_within_tolerance(spark, data_dir):
    exact = {
        (*row[:2], row[-1]): row
        for row in run_reference_sql("game_performance", data_dir).fetchall()
    }
    rows = queries.approx_game_performance(spark, data_dir).collect()
    assert sorted((*row[:2], row.date) for row in rows) == sorted(exact)
    pairs = [
        pair for row in rows for pair in zip(row[2:5], exact[*row[:2], row.date][2:5])
    ]
    assert all((estimate is None) == (count is None) for estimate, count in pairs)
    assert_counts_are_close(pair for pair in pairs if None not in pair)
    assert all((row.active_num or 0) <= row.cover_num <= row.user_num for row in rows)


def test_approx_performance_with_more_users_than_sketch_registers(spark):
    template_df = usage_table(spark, [make_record("m", None, "game")])
    user_id_col = explode(sequence(lit(1), lit(200_000)).cast("array<string>"))
    row = estimates.approx_game_performance(
        template_df.withColumn("tdid", user_id_col)
    ).first()
    assert row[2:5] == pytest.approx([200_000] * 3, rel=0.05)


def test_approx_cumulative_reach_is_within_tolerance(spark, data_dir):
    records = run_reference_sql("game_activity", data_dir).filter("tdid IS NOT NULL")
    activity_by_code = group_values_by_key(
        records.select("type_code, (date, tdid, is_active)").fetchall()
    )
    exact = {}
    for date, *_ in run_reference_sql("months", data_dir).fetchall():
        for (code,), activity in activity_by_code.items():
            if users := {user for month, user, _ in activity if month <= date}:
                active_users = {
                    user for month, user, active in activity if month <= date and active
                }
                exact[date, code] = (len(users), len(active_users))
    rows = queries.approx_cumulative_reach(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    assert_counts_are_close(
        pair for row in rows for pair in zip(row[2:], exact[row[:2]])
    )


def test_approx_game_demand_quantiles_are_within_rank_error(spark, data_dir):
    profiles = run_reference_sql("user_game_profile", data_dir).fetchall()
    game_counts = {(date, user): game_num for user, _, game_num, date in profiles}
    holdings = (
        run_reference_sql("holdings", data_dir).select("date, tdid, pkgName").fetchall()
    )
    exact = group_values_by_key(
        (date, game, game_counts[date, user])
        for date, user, game in holdings
        if (date, user) in game_counts
    )
    rows = queries.approx_game_demand_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact)
    for row in rows:
        values = np.array(exact[row[:2]])
        assert row.audience_num == len(values)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90)):
            assert estimate in values
            assert (
                np.mean(values < estimate) - 0.01
                <= quantile
                <= np.mean(values <= estimate) + 0.01
            )


def test_approx_audience_overlap_is_within_tolerance(spark, data_dir):
    overlaps = run_reference_sql("audience_overlaps", data_dir).filter("pkg_a < pkg_b")
    exact = {
        row[:2]: row[-1]
        for row in overlaps.filter("least(a_num, b_num) >= 5").fetchall()
    }
    estimated = {
        row[:2]: row[2]
        for row in queries.approx_audience_overlap(spark, data_dir).collect()
    }
    assert (
        estimated.keys()
        >= {pair for pair, jaccard in exact.items() if jaccard >= 0.3}
        > set()
    )
    assert all(
        exact[pair] >= 0.1 and abs(exact[pair] - estimated[pair]) <= 0.1
        for pair in estimated
    )


def test_approx_overlap_prunes_most_pairs_and_keeps_high_recall(spark, large_data):
    overlaps = run_reference_sql("audience_overlaps", large_data).filter(
        "pkg_a < pkg_b"
    )
    overlapping_pairs = overlaps.filter(
        "least(a_num, b_num) >= 5 AND both_num >= 2"
    ).fetchall()
    exact = {row[:2]: row[-1] for row in overlapping_pairs}
    usage_df = read_usage(spark, large_data)

    candidate_count = estimates.find_overlap_candidates(
        estimates.build_audience_sketches(usage_df, 5, 256)
    ).count()
    estimated = {
        row[:2]: row[2] for row in estimates.approx_audience_overlap(usage_df).collect()
    }

    similar_pairs = {pair for pair, jaccard in exact.items() if jaccard >= 0.3}
    assert len(similar_pairs & estimated.keys()) >= 0.95 * len(similar_pairs) > 0
    assert all(
        exact[pair] >= 0.1 and abs(exact[pair] - estimated[pair]) <= 0.1
        for pair in estimated
    )
    assert candidate_count < len(exact) / 3


def test_approx_overlap_with_audiences_much_larger_than_sketch_size(spark):
    user_ranges = {
        "a": (0, 6000),
        "b": (2000, 8000),
        "c": (7500, 9000),
        "d": (7500, 8000),
        "e": (0, 20),
    }
    records = [
        make_record("m", f"u{user}", game)
        for game in user_ranges
        for user in range(*user_ranges[game])
    ]
    rows = estimates.approx_audience_overlap(usage_table(spark, records)).collect()
    exact = {("a", "b"): 1 / 2, ("c", "d"): 1 / 3}
    assert {row[:2]: row.jaccard for row in rows} == pytest.approx(exact, abs=0.1)


@pytest.mark.parametrize("dataset", ["large_data", "odd_data"])
def test_approx_heavy_keys_finds_all_heavy_hitters(spark, request, dataset):
    usage_df = read_usage(spark, request.getfixturevalue(dataset))
    totals = dict(usage_df.groupBy("date").count().collect())
    keys_df = usage_df.unpivot("date", ["tdid", "pkgName"], "field", "value").dropna()
    exact = {
        row[:3]: row[3] for row in keys_df.groupBy(*keys_df.columns).count().collect()
    }
    rows = estimates.approx_heavy_keys(usage_df).collect()
    assert {row[:3] for row in rows} >= {
        key for key in exact if exact[key] >= totals[key[0]] / 100
    }
    for row in rows:
        assert row.total_rows == totals[row.date]
        assert (
            abs(row.row_num - exact[row[:3]]) <= row.total_rows / 200 <= exact[row[:3]]
        )


def test_panel_sample_keeps_all_records_for_ten_percent_of_users(spark, data_dir):
    usage_df = read_usage(spark, data_dir)
    records = usage_df.collect()
    sample = queries.panel_sample(spark, data_dir).collect()
    users = {row.tdid for row in records} - {None}
    sampled_users = {row.tdid for row in sample}
    assert sampled_users <= users
    assert abs(len(sampled_users) - len(users) / 10) <= 1.2 * math.sqrt(len(users)) + 1
    assert Counter(sample) == Counter(
        row for row in records if row.tdid in sampled_users
    )
    active_sample_df = estimates.panel_sample(
        usage_df.filter("is_active").repartition(3)
    )
    assert_same_rows(active_sample_df, [row for row in sample if row.is_active])


def test_bootstrap_errors_are_deterministic_and_match_analytic_errors(spark, data_dir):
    features = run_reference_sql("user_demand_features", data_dir).filter(
        "ratio_game IS NOT NULL"
    )
    ratios = dict(features.select("(date, tdid), ratio_game").fetchall())
    members = run_reference_sql("category_audience", data_dir).fetchall()
    exact = group_values_by_key(
        (date, code, ratios[date, user])
        for code, user, date in members
        if (date, user) in ratios
    )
    rows = queries.demand_bootstrap_errors(spark, data_dir).collect()
    assert sorted(rows) == sorted(
        queries.demand_bootstrap_errors(spark, data_dir).collect()
    )
    assert sorted(row[:2] for row in rows) == sorted(
        key for key in exact if len(exact[key]) > 1
    )

    within_tolerance = []
    for row in rows:
        values = np.array(exact[row[:2]])
        assert row[2:5] == pytest.approx(
            (len(values), values.mean(), values.var(ddof=1))
        )
        second_moment, fourth_moment = (
            np.mean((values - values.mean()) ** power) for power in (2, 4)
        )
        if len(values) >= 30 and fourth_moment > 1.2 * second_moment**2:
            analytic_errors = np.sqrt(
                np.array([second_moment, fourth_moment - second_moment**2])
                / len(values)
            )
            within_tolerance.append(row[5:] == pytest.approx(analytic_errors, rel=0.25))
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)


def test_bootstrap_errors_match_analytic_errors_for_large_category(spark):
    app_counts = [1 + user % 7 for user in range(350)]
    records = [
        make_record("m", f"u{user}", f"app{app}", code="T101" if app else "T201")
        for user, count in enumerate(app_counts)
        for app in range(count)
    ]
    (row,) = estimates.demand_bootstrap_errors(usage_table(spark, records)).collect()
    ratios = 1 / np.array(app_counts)
    analytic_errors = np.sqrt(
        [ratios.var() / 350, np.square(ratios - ratios.mean()).var() / 350]
    )
    assert row[5:] == pytest.approx(analytic_errors, rel=0.2)

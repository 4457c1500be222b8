"""Invariants that query results must satisfy for any input data."""

import pytest
from pyspark.sql.functions import col

from playgauge.operators import (
    baskets,
    demand,
    market,
    overlap,
    performance,
    profiles,
    retention,
)
from playgauge.sources.tables import read_usage
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    add_sequence_numbers,
    make_record,
    usage_table,
    write_data_folder,
)

MAIN_TRANSFORMS = [
    performance.game_performance,
    demand.category_demand,
    demand.game_demand,
]


@pytest.fixture
def usage(spark, odd_data):
    return read_usage(spark, odd_data)


@pytest.mark.parametrize("operator", MAIN_TRANSFORMS)
def test_results_ignore_later_duplicates_and_row_order(usage, operator):
    duplicates = usage.withColumn("seq", col("seq") + 10**17)
    assert_same_rows(operator(duplicates.union(usage).repartition(5)), operator(usage))


@pytest.mark.parametrize("operator", MAIN_TRANSFORMS)
def test_months_are_computed_independently(usage, operator):
    in_month = col("date") == "007"
    actual = (
        operator(usage.filter(in_month)).collect()
        + operator(usage.filter(~in_month)).collect()
    )
    assert_same_rows(actual, operator(usage))


def test_mau_and_coverage_are_within_bounds(usage):
    for row in performance.game_performance(usage).collect():
        assert 0 <= (row.mau or 0) <= row.coverage <= 1


def test_category_shares_sum_to_one(usage):
    shares = profiles.user_category_share(usage).filter(col("game_num") > 0)
    totals = [
        row[-1] for row in shares.groupBy("date", "tdid").sum("type_ratio").collect()
    ]
    assert totals and totals == pytest.approx([1] * len(totals))


def test_user_counts_reconcile_across_months(usage):
    previous_user_count = 0
    for row in sorted(retention.panel_turnover(usage).collect()):
        assert row.new_num + row.retained_num + row.returned_num == row.user_num
        assert row.retained_num + row.lost_num == previous_user_count
        previous_user_count = row.user_num


def test_user_flows_sum_to_game_reach(usage):
    flows = retention.game_user_flows(usage).collect()
    reach = {
        row[:2]: row.cover_num
        for row in retention.rolling_game_reach(usage, 1).collect()
    }
    assert flows
    for row in flows:
        assert row.kept_num + row.installed_num + row.joined_num == reach.get(
            row[:2], 0
        )


def test_retention_counts_never_exceed_cohort_size(usage):
    cohorts = retention.game_retention_cohorts(usage).collect()
    assert cohorts
    for row in cohorts:
        assert row.active_num <= row.cover_num <= row.present_num <= row.cohort_num
        assert row.age > 0 or row.cover_num == row.cohort_num


def test_concentration_metrics_are_within_bounds(usage):
    categories = market.category_concentration(usage).collect()
    assert categories
    for row in categories:
        assert 1 / row.active_games - 1e-12 <= row.hhi <= row.top4_share <= 1
        assert 0 <= row.gini <= 1 - 1 / row.active_games


def test_category_overlap_is_symmetric(usage):
    counts = {row[:3]: row[3:5] for row in overlap.category_overlap(usage).collect()}
    assert counts and all(
        counts[date, b, a] == value for (date, a, b), value in counts.items()
    )


def test_deduplication_is_idempotent(usage):
    deduplicated = profiles.dedup_keep_first(usage)
    assert_same_rows(profiles.dedup_keep_first(deduplicated), deduplicated)


def test_reach_portfolio_is_independent_of_block_size(usage, odd_data):
    portfolio = baskets.reach_portfolio(usage, block_size=1)
    assert_matches_definition(portfolio, "reach_portfolio", odd_data)


def test_play_streaks_support_more_than_64_months(spark, tmp_path):
    records = [
        make_record(f"{month:03}", user, "game", active=month % period > 0)
        for month in range(140)
        for user, period in (("u1", 9), ("u2", 100))
    ]
    data_dir = write_data_folder(tmp_path, {"app_usage": add_sequence_numbers(records)})
    streaks = retention.play_streaks(read_usage(spark, data_dir))
    assert_matches_definition(streaks, "play_streaks", data_dir)


def test_leaving_the_panel_is_not_an_uninstall(spark):
    chat_months = {"keeps": "1234", "removes": "1234", "leaves": "12", "joins": "23"}
    game_months = {"keeps": "234", "removes": "2", "leaves": "2", "joins": "2"}
    usage = usage_table(
        spark,
        [
            make_record(month, user, "chat", code="T101")
            for user in chat_months
            for month in chat_months[user]
        ]
        + [
            make_record(month, user, "game")
            for user in game_months
            for month in game_months[user]
        ],
    )
    expected = [("game", 1, 2, 1, 0.5), ("game", 2, 1, 0, 0.5)]
    assert_same_rows(retention.game_survival(usage), expected)

"""Test market, retention, overlap and quality operators against a hand-computed quarter."""

import pytest

from playgauge.operators import market, overlap, quality, retention
from tests.support import assert_same_rows, make_record, usage_table

# Installed apps by month and user, one letter per app; uppercase means active.
# a and b are puzzle games, c is a card game, and x is a non-game app.
PANEL = {
    "1": {"u1": "ABx", "u2": "Ab", "u3": "A", "u4": "x"},
    "2": {"u1": "aC", "u2": "AC", "u4": "Cx", "u5": "c"},
    "3": {"u1": "AB", "u3": "B"},
}
CODES = {"a": "T201", "b": "T201", "c": "T202", "x": "T101"}

EXPECTED = {
    market.top_games_per_category: [
        ("1", "T201", 1, "a", 3, 3, 1.0, 1.0),
        ("1", "T201", 2, "b", 1, 2, 1 / 2, 1 / 3),
        ("2", "T201", 1, "a", 1, 2, 1 / 2, 1.0),
        ("2", "T202", 1, "c", 3, 4, 3 / 4, 1.0),
        ("3", "T201", 1, "b", 2, 2, 1.0, 1.0),
        ("3", "T201", 2, "a", 1, 1, 1.0, 1 / 2),
    ],
    market.category_concentration: [
        ("1", "T201", 2, 10 / 16, 1.0, 1 / 4),
        ("2", "T201", 1, 1.0, 1.0, 0.0),
        ("2", "T202", 1, 1.0, 1.0, 0.0),
        ("3", "T201", 2, 5 / 9, 1.0, 1 / 6),
    ],
    market.performance_trend: [
        ("2", "T201", "a", 1 / 4, 1 / 2, -1 / 2, -1 / 4, 1, 1),
        ("2", "T201", "b", 0.0, 0.0, -1 / 4, -1 / 2, None, 2),
        ("2", "T202", "c", 3 / 4, 1.0, 3 / 4, 1.0, 1, None),
        ("3", "T201", "a", 1 / 2, 1 / 2, 1 / 4, 0.0, 2, 1),
        ("3", "T201", "b", 1.0, 1.0, 1.0, 1.0, 1, None),
        ("3", "T202", "c", 0.0, 0.0, -3 / 4, -1.0, None, 1),
    ],
    market.category_entry_exit: [
        ("2", "T201", 1, 0, 0, 1, 0.0),
        ("2", "T202", 1, 1, 0, 0, 1.0),
        ("3", "T201", 2, 0, 1, 0, 0.0),
        ("3", "T202", 0, 0, 0, 1, None),
    ],
    market.game_lifecycle: [
        ("a", "1", "3", 3, 3 / 4, "1", "2"),
        ("b", "1", "3", 2, 1.0, "3", None),
        ("c", "2", "2", 1, 3 / 4, "2", "3"),
    ],
    market.game_usage_intensity: [
        ("1", "a", 3, 3, 6, 2.0, 2.0),
        ("1", "b", 1, 1, 1, 1.0, 1.0),
        ("2", "a", 1, 1, 2, 2.0, 2.0),
        ("2", "c", 3, 3, 7, 7 / 3, 2.0),
        ("3", "a", 1, 1, 1, 1.0, 1.0),
        ("3", "b", 2, 2, 4, 2.0, 2.0),
    ],
    retention.panel_turnover: [
        ("1", 4, 4, 0, 0, 0),
        ("2", 4, 1, 3, 0, 1),
        ("3", 2, 0, 1, 1, 3),
    ],
    retention.balanced_panel_performance: [
        ("T201", "a", 1, 1, 1, 1.0, 1.0, "1"),
        ("T201", "b", 1, 1, 1, 1.0, 1.0, "1"),
        ("T201", "a", None, 1, 1, None, 1.0, "2"),
        ("T202", "c", 1, 1, 1, 1.0, 1.0, "2"),
        ("T201", "a", 1, 1, 1, 1.0, 1.0, "3"),
        ("T201", "b", 1, 1, 1, 1.0, 1.0, "3"),
    ],
    retention.rolling_game_reach: [
        ("1", "a", 3, 3, 4, 3 / 4, 3 / 4),
        ("1", "b", 2, 1, 4, 2 / 4, 1 / 4),
        ("2", "a", 3, 3, 5, 3 / 5, 3 / 5),
        ("2", "b", 2, 1, 5, 2 / 5, 1 / 5),
        ("2", "c", 4, 3, 5, 4 / 5, 3 / 5),
        ("3", "a", 3, 3, 5, 3 / 5, 3 / 5),
        ("3", "b", 3, 2, 5, 3 / 5, 2 / 5),
        ("3", "c", 4, 3, 5, 4 / 5, 3 / 5),
    ],
    retention.game_user_flows: [
        ("2", "a", 2, 0, 0, 0, 1),
        ("2", "b", 0, 0, 0, 2, 0),
        ("2", "c", 0, 3, 1, 0, 0),
        ("3", "a", 1, 0, 0, 0, 1),
        ("3", "b", 0, 1, 1, 0, 0),
        ("3", "c", 0, 0, 0, 1, 3),
    ],
    retention.game_retention_cohorts: [
        ("a", "1", 0, 3, 3, 3, 3, 1.0),
        ("a", "1", 1, 3, 2, 2, 1, 1 / 2),
        ("a", "1", 2, 3, 2, 1, 1, 1 / 2),
        ("b", "1", 0, 2, 2, 2, 1, 1 / 2),
        ("b", "1", 1, 2, 2, 0, 0, 0.0),
        ("b", "1", 2, 2, 1, 1, 1, 1.0),
        ("b", "3", 0, 1, 1, 1, 1, 1.0),
        ("c", "2", 0, 4, 4, 4, 3, 3 / 4),
        ("c", "2", 1, 4, 1, 0, 0, 0.0),
    ],
    retention.play_streaks: [
        ("a", 1, 3, 1, 1.0),
        ("a", 2, 1, 0, 1 / 4),
        ("b", 1, 3, 2, 1.0),
        ("c", 1, 3, 0, 1.0),
    ],
    retention.category_transitions: [
        ("2", "T201", "T201", 1, 1 / 2),
        ("2", "T201", "T202", 1, 1 / 2),
        ("2", "none", "T202", 1, 1.0),
        ("3", "T202", "T201", 1, 1.0),
    ],
    overlap.game_co_install: [
        ("1", "a", "b", 2, 3, 2, 2 / 3, 4 / 3),
        ("2", "a", "c", 2, 2, 4, 1 / 2, 1.0),
    ],
    overlap.similar_games: [
        ("a", 1, "b", 3, 1.0),
        ("a", 2, "c", 2, 2 / 5),
        ("b", 1, "a", 3, 1.0),
        ("b", 2, "c", 2, 2 / 5),
        ("c", 1, "a", 2, 2 / 5),
        ("c", 2, "b", 2, 2 / 5),
    ],
    overlap.game_loyalty: [
        ("1", "T201", "a", 3, 2, 1 / 3, 5 / 6),
        ("1", "T201", "b", 1, 0, 1.0, 1 / 2),
        ("2", "T201", "a", 1, 1, 0.0, 1.0),
        ("2", "T202", "c", 3, 3, 0.0, 1.0),
        ("3", "T201", "a", 1, 0, 1.0, 1 / 2),
        ("3", "T201", "b", 2, 1, 1 / 2, 3 / 4),
    ],
    overlap.category_overlap: [
        ("2", "T201", "T202", 2, 1, 2, 1.0),
        ("2", "T202", "T201", 2, 1, 4, 1 / 2),
    ],
    overlap.nongame_affinity: [
        ("1", "a", "T101", 1, 3, 1 / 3, 2 / 3),
        ("1", "b", "T101", 1, 2, 1 / 2, 1.0),
        ("2", "c", "T101", 1, 4, 1 / 4, 1.0),
    ],
}

DIRTY_RECORDS = [
    make_record("1", "u1", "a"),
    make_record("1", "u1", "a"),
    make_record("1", "u1", "a", active=False, code="T101"),
    make_record("1", "u2", "a", app_hash="other"),
    make_record("1", None, "b", active=None, app_hash=None),
    make_record("1", "u2", None, code=None),
    make_record("2", None, "a"),
]


@pytest.fixture(scope="module")
def usage(spark):
    return usage_table(
        spark,
        [
            make_record(
                month,
                user,
                app.lower(),
                app.isupper(),
                CODES[app.lower()],
                uses=user[1:],
            )
            for month, apps_by_user in PANEL.items()
            for user, apps in apps_by_user.items()
            for app in apps
        ],
    )


@pytest.mark.parametrize("operator", EXPECTED)
def test_operator_returns_expected_rows(usage, operator):
    assert_same_rows(operator(usage), EXPECTED[operator])


def test_quality_report(spark):
    assert_same_rows(
        quality.usage_quality_report(usage_table(spark, DIRTY_RECORDS)),
        [
            ("1", 6, 4, 1, 1, 1, 1, 1, 1, 1, "u1", 3),
            ("2", 1, 1, 1, 0, 0, 0, 0, 0, 0, None, 0),
        ],
    )


def test_identity_conflicts(spark):
    assert_same_rows(
        quality.app_identity_conflicts(usage_table(spark, DIRTY_RECORDS)),
        [("1", "a", ["T101", "T201"], 2, 2, "T201", True)],
    )

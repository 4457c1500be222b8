"""Test operators against hand-computed results for a small one-month dataset."""

import pytest

from playgauge.operators import audiences, demand, performance, profiles
from tests.support import assert_same_rows, usage_table

RECORDS = [
    ("u1", "g.alpha", True, "Puzzle", "T201", "5", "hA"),
    (
        "u1",
        "g.alpha",
        True,
        "Action",
        "T202",
        "5",
        "hA",
    ),  # second category code for the same app
    ("u1", "g.beta", False, "Action", "T202", "0", "hB"),  # never active
    ("u1", "a.chat", True, "Social", "T101", "9", "hC"),
    (
        "u2",
        "g.alpha",
        False,
        "Puzzle",
        "T201",
        "0",
        "hA",
    ),  # inactive here, active in the next row
    ("u2", "g.alpha", True, "Puzzle", "T201", "2", "hA"),
    ("u2", "a.misc", True, None, None, "1", "hM"),  # app with a null category
    ("u3", "a.chat", True, "Social", "T101", "3", "hC"),  # user with no games
    (
        "u4",
        "g.gamma",
        True,
        "Social",
        "T101",
        "1",
        "hG",
    ),  # first code is not a game code
    ("u4", "g.gamma", True, "Card", "T203", "1", "hG"),
    ("u5", "g.beta", None, "Action", "T202", "0", None),  # produces 0/0 ratios
    (
        None,
        "g.delta",
        True,
        "Puzzle",
        "T201",
        "1",
        "hD",
    ),  # null user: counts are 0, not null
    ("u6", None, True, "Puzzle", "T201", "1", "hE"),
    (
        "u6",
        "g.omega",
        True,
        "Other",
        "XT29",
        "1",
        "hO",
    ),  # game marker is a substring, not a prefix
    (
        "u6",
        "g.omega",
        True,
        "Board",
        "T204",
        "1",
        "hO",
    ),  # never an app's first category
    (
        "u1",
        "g.alpha",
        True,
        "Puzzle",
        "T201",
        "5",
        "hA",
    ),  # duplicate of the first record
    (
        "u3",
        "a.lower",
        True,
        "Other",
        "t201",
        "1",
        "hL",
    ),  # lowercase code is not a game code
    (
        "u2",
        "g.alpha2",
        False,
        "Action",
        "T202",
        "0",
        "hA",
    ),  # hash shared by two packages
    ("u1", "g.zeta", True, "Puzzle", "T201", "4", "hZ"),
]


@pytest.fixture(scope="module")
def usage(spark):
    return usage_table(spark, [(*fields, "20170131") for fields in RECORDS])


def statistics(key, *values):
    return (key, *(None if value is None else float(value) for value in values))


def single_user_statistics(key, *means):
    return statistics(key, *(value for mean in means for value in (mean, None)))


def test_catalog(usage):
    assert_same_rows(
        audiences.game_catalog(usage).drop("date"),
        [
            ("Puzzle", "T201", "g.alpha", "hA"),
            ("Puzzle", "T201", "g.delta", "hD"),
            ("Puzzle", "T201", "g.zeta", "hZ"),
            ("Action", "T202", "g.alpha", "hA"),
            ("Action", "T202", "g.alpha2", "hA"),
            ("Action", "T202", "g.beta", "hB"),
            ("Action", "T202", "g.beta", None),
            ("Card", "T203", "g.gamma", "hG"),
            ("Board", "T204", "g.omega", "hO"),
            ("Other", "XT29", "g.omega", "hO"),
        ],
    )


def test_category_audience(usage):
    users_by_code = {
        "T201": ["u1", "u2", "u6", None],
        "T202": ["u1", "u2", "u5"],
        "T203": ["u4"],
        "T204": ["u6"],
        "XT29": ["u6"],
    }
    expected = [(code, user) for code in users_by_code for user in users_by_code[code]]
    assert_same_rows(audiences.category_audience(usage).drop("date"), expected)


def test_game_activity(usage):
    assert_same_rows(
        audiences.game_activity(usage).drop("date"),
        [
            ("g.alpha", "u1", "T201", True),
            ("g.alpha", "u1", "T202", True),
            ("g.alpha", "u2", "T201", False),
            ("g.alpha", "u2", "T201", True),
            ("g.alpha2", "u2", "T202", False),
            ("g.beta", "u1", "T202", False),
            ("g.beta", "u5", "T202", None),
            ("g.delta", None, "T201", True),
            ("g.gamma", "u4", "T203", True),
            ("g.omega", "u6", "T204", True),
            ("g.omega", "u6", "XT29", True),
            ("g.zeta", "u1", "T201", True),
            (None, "u6", "T201", True),
        ],
    )


def test_game_audience_includes_user_once_per_category_code(usage):
    users_by_game = {
        "g.alpha": ["u1", "u1", "u2"],
        "g.alpha2": ["u2"],
        "g.beta": ["u1", "u5"],
        "g.delta": [None],
        "g.gamma": ["u4"],
        "g.omega": ["u6", "u6"],
        "g.zeta": ["u1"],
        None: ["u6"],
    }
    expected = [(game, user) for game in users_by_game for user in users_by_game[game]]
    assert_same_rows(audiences.game_audience(usage).drop("date"), expected)


def test_category_shares(usage):
    assert_same_rows(
        profiles.user_category_share(usage).drop("date"),
        [
            ("u1", 2, 3, "T201", 2, 2 / 3),
            ("u1", 2, 3, "T202", 1, 1 / 3),
            ("u2", 1, 1, "T201", 1, 1.0),
            ("u5", 1, 0, "T202", 0, None),
            ("u6", 2, 2, "T201", 1, 1 / 2),
            ("u6", 2, 2, "XT29", 1, 1 / 2),
        ],
    )


def test_app_profiles(usage):
    assert_same_rows(
        profiles.user_app_profile(usage).drop("date"),
        [
            ("u1", 4, 3),
            ("u2", 2, 2),
            ("u3", 2, 2),
            ("u4", 1, 1),
            ("u5", 0, 1),
            ("u6", 2, 2),
        ],
    )


def test_demand_features(usage):
    assert_same_rows(
        profiles.user_demand_features(usage).drop("date"),
        [
            ("u1", 4, 3, 2, 3, 3 / 4, 2 / 3),
            ("u2", 2, 2, 1, 1, 1 / 2, 1 / 2),
            ("u5", 0, 1, 1, 0, None, 1.0),
            ("u6", 2, 2, 2, 2, 1.0, 1.0),
        ],
    )


def test_performance(usage):
    assert_same_rows(
        performance.game_performance(usage).drop("date"),
        [
            ("T201", "g.alpha", 2, 2, 6, 1 / 3, 1 / 3),
            ("T201", "g.delta", 0, 0, 6, 0.0, 0.0),
            ("T201", "g.zeta", 1, 1, 6, 1 / 6, 1 / 6),
            ("T202", "g.alpha", 1, 1, 6, 1 / 6, 1 / 6),
            ("T202", "g.alpha2", None, 1, 6, None, 1 / 6),
            ("T202", "g.beta", None, 2, 6, None, 1 / 3),
            ("T203", "g.gamma", 1, 1, 6, 1 / 6, 1 / 6),
            ("T204", "g.omega", 1, 1, 6, 1 / 6, 1 / 6),
            ("XT29", "g.omega", 1, 1, 6, 1 / 6, 1 / 6),
        ],
    )


def test_category_demand(usage):
    type_ratios = (13 / 18, 7 / 108)
    assert_same_rows(
        demand.category_demand(usage).drop("date"),
        [
            statistics(
                "T201", 8 / 3, 4 / 3, 7 / 3, 1 / 3, 5 / 3, 1 / 3, 2, 1, 3 / 4, 1 / 16
            )
            + type_ratios * 2,
            statistics("T202", 2, 4, 2, 1, 4 / 3, 1 / 3, 4 / 3, 7 / 3, 5 / 8, 1 / 32)
            + (*type_ratios, 1 / 3, None),
            single_user_statistics("T204", 2, 2, 2, 2, 1, 1, None),
            single_user_statistics("XT29", 2, 2, 2, 2, 1, 1, 1 / 2),
        ],
    )


def test_game_demand_counts_user_once_per_category_code(usage):
    assert_same_rows(
        demand.game_demand(usage).drop("date"),
        [
            statistics(
                "g.alpha", 10 / 3, 4 / 3, 8 / 3, 1 / 3, 5 / 3, 1 / 3, 7 / 3, 4 / 3
            )
            + (2 / 3, 1 / 48, 11 / 18, 1 / 108),
            single_user_statistics("g.alpha2", 2, 2, 1, 1, 1 / 2, 1 / 2),
            statistics("g.beta", 2, 8, 2, 2, 3 / 2, 1 / 2, 3 / 2, 9 / 2)
            + (3 / 4, None, 5 / 6, 1 / 18),
            statistics("g.omega", 2, 0, 2, 0, 2, 0, 2, 0, 1, 0, 1, 0),
            single_user_statistics("g.zeta", 4, 3, 2, 3, 3 / 4, 2 / 3),
        ],
    )


def test_game_demand_over_distinct_users(usage):
    games = {
        row.pkgName: row for row in demand.game_demand_distinct_users(usage).collect()
    }
    assert (games["g.alpha"].g_app_m, games["g.alpha"].g_app_v) == (3, 2)
    assert (games["g.omega"].audience_num, games["g.omega"].g_app_v) == (1, None)

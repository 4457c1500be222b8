"""Tests for game displacement on a panel small enough to verify by hand."""

from playgauge.operators.displacement import game_displacement
from tests.support import assert_same_rows, make_record, usage_table


def test_compares_installers_with_controls_who_played_the_same_games(spark):
    january = [
        make_record("01", user, "old")
        for user in ("stays", "quits", "moves", "adds", "leaves")
    ]
    february = [
        make_record("02", "stays", "old"),
        make_record("02", "stays", "old", active=False),
        make_record("02", "quits", "notes", code="T101"),
        make_record("02", "moves", "old", active=None),
        make_record("02", "moves", "rival"),
        make_record("02", "adds", "old"),
        make_record("02", "adds", "rival", active=False),
        make_record("02", "adds", "extra"),
        make_record("02", "joins", "rival"),
    ]
    without_controls = [make_record("01", "moves", "rare")]
    assert_same_rows(
        game_displacement(usage_table(spark, january + february + without_controls)),
        [("rival", 2, 2, 0.5, 0.5, 1.0), ("extra", 1, 1, 1.0, 0.5, 2.0)],
    )


def test_ratio_is_null_when_control_retention_is_zero(spark):
    records = [
        make_record("01", "installer", "old"),
        make_record("01", "control", "old"),
        make_record("02", "installer", "old"),
        make_record("02", "installer", "new"),
        make_record("02", "control", "old", active=False),
    ]
    assert game_displacement(usage_table(spark, records)).collect() == [
        ("new", 1, 1, 1, 0, None)
    ]

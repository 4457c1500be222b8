"""Tests for incremental table refresh after manifest changes. The malformed line is synthetic."""

from unittest import mock

import pytest

from playgauge.jobs.refresh import StoredTables
from playgauge.jobs.user_apps import UserAppTable
from playgauge.plans.joins import create_local_table
from playgauge.schema import MANIFEST_SCHEMA
from playgauge.sources.loading import read_load_report, read_quarantine
from playgauge.sources.shards import EXTRA_NULL_TOKENS_KEY
from tests.support import assert_same_rows, file_states, shard_line, write_shards

SHARDS = {
    "a": [shard_line("u1")],
    "b": [shard_line("u2", code="T202"), shard_line("u1", active="false", code="T202")],
    "flawed": [shard_line("u3"), 'bro"ken'],
}


@pytest.fixture
def refresh(spark, tmp_path):
    """Return a function that refreshes tables given each month's headerless shard names."""
    input_dir = write_shards(tmp_path / "in", SHARDS)

    def run_refresh(tables, **shards_by_month):
        entries = [
            (date, path, False, position)
            for date, paths in shards_by_month.items()
            for position, path in enumerate(paths.split())
        ]
        return tables.refresh(
            input_dir, create_local_table(spark, entries, MANIFEST_SCHEMA)
        )

    return run_refresh


def assert_same_tables(actual, expected):
    assert_same_rows(actual.records(), expected.records())
    assert_same_rows(actual.performance(), expected.performance())
    assert_same_rows(actual.history.read(), expected.history.read())
    assert_same_rows(actual.user_apps.read(), expected.user_apps.read())


def test_refresh_updates_only_changed_months_and_matches_full_rebuild(
    spark, refresh, tmp_path
):
    output_dir = tmp_path / "out"
    tables = StoredTables(spark, str(output_dir))
    rebuilt = StoredTables(spark, str(tmp_path / "fresh"))
    refresh(tables, m2="a", m3="a b", m4="flawed", m5="late", m6="lost", m7="a")
    m2_file_states = file_states(output_dir / "app_usage.parquet/date=m2")
    write_shards(tmp_path / "in", {"late": SHARDS["a"]})
    corrected = dict(m1="a", m2="a", m3="b a", m4="flawed lost", m5="late", m6="lost")

    assert refresh(tables, **corrected) == {
        "m1": "added",
        "m2": "unchanged",
        "m3": "reloaded",
        "m4": "withdrawn",
        "m5": "reloaded",
        "m6": "refused",
        "m7": "withdrawn",
    }

    assert file_states(output_dir / "app_usage.parquet/date=m2") == m2_file_states
    refresh(rebuilt, **corrected)
    assert_same_tables(tables, rebuilt)
    assert_same_rows(
        tables.history.read().select(
            "type_code", "first_date", "last_date", "is_current"
        ),
        [("T201", "m1", "m5", True), ("T202", "m3", "m3", False)],
    )
    assert read_quarantine(spark, str(output_dir)).isEmpty()
    assert_same_rows(
        read_load_report(spark, str(output_dir))
        .filter("status != 'loaded'")
        .select("date", "status"),
        [("m4", "refused"), ("m6", "refused"), ("m7", "unlisted")],
    )

    states_before_rerun = file_states(output_dir)
    assert set(refresh(tables, **corrected).values()) == {"unchanged", "refused"}
    assert file_states(output_dir) == states_before_rerun


def test_new_null_token_triggers_reload(spark, refresh, configure, tmp_path):
    tables = StoredTables(spark, str(tmp_path / "out"))
    refresh(tables, m1="a")
    configure({EXTRA_NULL_TOKENS_KEY: "u1"})
    assert refresh(tables, m1="a") == {"m1": "reloaded"}
    assert tables.records().first().tdid is None


def test_reverting_manifest_rolls_back_interrupted_refresh(spark, refresh, tmp_path):
    tables, rebuilt = (
        StoredTables(spark, str(tmp_path / name)) for name in ("out", "fresh")
    )
    refresh(tables, m1="a")
    with mock.patch.object(UserAppTable, "update", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            refresh(tables, m1="b", m2="b")

    assert refresh(tables, m1="a") == {"m1": "reloaded", "m2": "withdrawn"}
    refresh(rebuilt, m1="a")
    assert_same_tables(tables, rebuilt)

"""Tests for job idempotency, recovery after interruption and argument validation."""

import gzip
from functools import partial

import pytest
from pyspark.sql.functions import col

from playgauge.jobs import backfill, pieces, restatement, results
from playgauge.jobs.catalog_history import CatalogHistory
from playgauge.jobs.ingest import read_loaded_usage, run_load
from playgauge.jobs.user_apps import UserAppTable
from playgauge.plans.concurrency import run_concurrently
from playgauge.plans.joins import create_local_table
from playgauge.plans.months import MonthIndex
from playgauge.schema import MANIFEST_SCHEMA
from playgauge.sources.archive import restore_shards
from playgauge.sources.tables import (
    read_late_usage,
    read_usage,
)
from tests.support import (
    HEADER,
    assert_matches_definition,
    assert_same_rows,
    file_states,
    make_record,
    shard_line,
    fail_before_commit,
    usage_table,
    write_shards,
)

SHARDS = {
    "jan-a": [HEADER, shard_line("u1", active="false"), shard_line("u2", code="T101")],
    "jan-b": [shard_line("u1"), shard_line("u3", active="false")],
    "feb": [shard_line("u1")],
    "apr": [shard_line("u4")],
}
MANIFEST_ENTRIES = [
    ("01", "jan-a", True, 0),
    ("01", "jan-b", False, 0),
    ("02", "feb", False, 0),
    ("03", "lost", False, 0),
    ("04", "apr", False, 0),
]
JANUARY_PERFORMANCE_ROW = ("T201", "game", 1, 2, 3, 1 / 3, 2 / 3, "01")
EXPECTED_PERFORMANCE = [
    JANUARY_PERFORMANCE_ROW,
    *(("T201", "game", 1, 1, 1, 1.0, 1.0, date) for date in ("02", "04")),
]


@pytest.fixture
def job(spark, tmp_path):
    """Return the input directory, manifest and output directory for a job."""
    manifest = create_local_table(spark, MANIFEST_ENTRIES, MANIFEST_SCHEMA)
    return write_shards(tmp_path / "in", SHARDS), manifest, str(tmp_path / "out")


def test_invalid_arguments_fail_before_writing_output(job, tmp_path):
    with pytest.raises(ValueError, match="unknown results"):
        results.run_results(*job, results=["perf", "revenue"])
    with pytest.raises(ValueError, match="no shards for 13"):
        results.run_results(*job, months=["01", "13"])
    assert not (tmp_path / "out").exists()


def test_rerun_overwrites_only_selected_months_and_results(spark, job, tmp_path):
    output_dir = tmp_path / "out"
    results.run_results(*job, results=["perf", "cover"])
    unaffected_paths = [
        output_dir / "cover",
        output_dir / "perf/date=01",
        output_dir / "perf/date=04",
    ]
    states_before = list(map(file_states, unaffected_paths))

    write_shards(
        tmp_path / "in", {"feb": [shard_line("u1", code="T101")], "apr": ["too,narrow"]}
    )
    results.run_results(*job, results=["perf"], months=["02", "04"])

    assert list(map(file_states, unaffected_paths)) == states_before
    assert_same_rows(
        results.get_result_shapes(
            spark, str(output_dir), ["perf", "cover"], ["01", "02"]
        ),
        [
            ("perf", "01", 1, 8),
            ("perf", "02", 0, 8),
            ("cover", "01", 1, 6),
            ("cover", "02", 1, 6),
        ],
    )


def test_backfill_resumes_and_overwrites_partially_written_month(spark, job, tmp_path):
    output_dir = tmp_path / "out"
    assert backfill.run_backfill(*job, stop_after=1) == ("01",)
    january_states = file_states(output_dir / "perf/date=01")
    write_shards(
        output_dir / "perf/date=02",
        {"part-0.csv": ["type_code,pkgName", "T201,cut off"]},
    )

    assert backfill.run_backfill(*job, months_per_step=2) == ("02", "03", "04")

    assert file_states(output_dir / "perf/date=01") == january_states
    assert_same_rows(
        results.read_result(spark, str(output_dir), "perf"), EXPECTED_PERFORMANCE
    )
    assert_same_rows(
        backfill.read_progress(spark, str(output_dir)),
        [
            ("01", "done", 1, 2, 4, 3, 1),
            ("02", "done", 2, 1, 1, 1, 1),
            ("03", "refused", 2, 1, None, None, None),
            ("04", "done", 2, 1, 1, 1, 1),
        ],
    )
    final_states = file_states(output_dir)
    assert backfill.run_backfill(*job) == ()
    assert file_states(output_dir) == final_states


def test_failure_in_last_month_preserves_completed_months(spark, tmp_path):
    months = [f"{month:02}" for month in range(1, 13)]
    output_dir = tmp_path / "out"
    entries = [
        (month, "last.gz" if month == "12" else "any", False, 0) for month in months
    ]
    input_dir = write_shards(tmp_path / "in", {"any": [shard_line("u1")]})
    job = (
        input_dir,
        create_local_table(spark, entries, MANIFEST_SCHEMA),
        str(output_dir),
    )
    compressed = gzip.compress(
        "\n".join(shard_line(f"u{user}") for user in range(50_000)).encode()
    )
    # Deliberately truncate the file well past its first line.
    (tmp_path / "in/last.gz").write_bytes(compressed[:-1000])

    with pytest.raises(Exception, match="last.gz"):
        backfill.run_backfill(*job)

    assert MonthIndex.of(
        backfill.read_progress(spark, str(output_dir))
    ).labels == tuple(months[:11])
    states_before_retry = file_states(output_dir / "perf")
    (tmp_path / "in/last.gz").write_bytes(compressed)
    assert backfill.run_backfill(*job) == ("12",)
    assert file_states(output_dir / "perf").items() > states_before_retry.items()


def test_partial_results_merge_exactly_without_source_shards(spark, job, tmp_path):
    output_dir = str(tmp_path / "out")
    pieces.run_in_batches(*job, months=["01", "03"], piece_of=lambda entry: entry.path)
    assert_same_rows(
        results.read_result(spark, output_dir, "perf"), [JANUARY_PERFORMANCE_ROW]
    )

    write_shards(tmp_path / "in", dict.fromkeys(SHARDS, []))
    pieces.merge_pieces(spark, output_dir, ["jan-b", "jan-a", "jan-b"], ["01"])
    assert_same_rows(
        results.read_result(spark, output_dir, "perf"), [JANUARY_PERFORMANCE_ROW]
    )


def test_restatement_is_idempotent_and_preserves_other_months(
    spark, odd_data, tmp_path
):
    usage_df = read_usage(spark, odd_data)
    late_df = read_late_usage(spark, odd_data)
    restatement.store_performance(usage_df, str(tmp_path))
    unaffected_states = file_states(tmp_path / "date=007")
    for _ in range(2):
        restated_months = restatement.restate_performance(
            usage_df, late_df, str(tmp_path)
        )

    assert restated_months == ("", "7", "new", "no users")
    assert file_states(tmp_path / "date=007") == unaffected_states
    stored_df = restatement.read_performance(spark, str(tmp_path))
    assert_matches_definition(stored_df, "restated_performance", odd_data)


def test_merge_is_atomic_order_independent_and_idempotent(spark, odd_data, tmp_path):
    table = UserAppTable(spark, str(tmp_path))
    late_df = read_late_usage(spark, odd_data)
    table.build(read_usage(spark, odd_data))
    initial_rows = table.read().collect()

    with fail_before_commit(), pytest.raises(InterruptedError):
        table.merge(late_df)
    assert_same_rows(table.read(), initial_rows)

    for batch_df in (
        late_df.filter(col("seq") > 0),
        late_df.filter(col("seq") <= 0),
        late_df,
    ):
        table.merge(batch_df)
    assert_matches_definition(table.read(), "merged_user_apps", odd_data)


def update_tables(usage_df, late_df, base_dir):
    """Update the performance, catalog history and user-app tables and return each table's rows."""
    history = CatalogHistory(usage_df.sparkSession, f"{base_dir}/history")
    user_apps = UserAppTable(usage_df.sparkSession, f"{base_dir}/apps")
    updates = [
        partial(
            restatement.update_performance, usage_df, late_df, f"{base_dir}/performance"
        ),
        partial(history.update, usage_df),
        partial(user_apps.update, usage_df, late_df),
    ]
    performance_df, _, _ = run_concurrently(usage_df.sparkSession, updates)
    return [df.collect() for df in (performance_df, history.read(), user_apps.read())]


def test_incremental_updates_match_full_rebuild_after_late_loads_and_reloads(
    spark, tmp_path
):
    def load(**apps_by_month):
        shards = {
            month: [
                f"u{user},{app},true,Puzzle,T201,1,#{app}"
                for user, app in enumerate(apps)
            ]
            for month, apps in apps_by_month.items()
        }
        entries = [(month, month, True, 0) for month in shards]
        input_dir = write_shards(
            tmp_path / "in", {name: [HEADER, *shards[name]] for name in shards}
        )
        run_load(
            input_dir,
            create_local_table(spark, entries, MANIFEST_SCHEMA),
            str(tmp_path / "data"),
        )
        return read_loaded_usage(spark, str(tmp_path / "data"))

    late_df = usage_table(spark, [make_record("m3", "u9", "a")])
    incremental_dir = tmp_path / "kept"
    update_tables(load(m0="z", m1="a", m3="a", m4="c"), late_df, incremental_dir)
    unaffected_states = file_states(incremental_dir / "performance/date=m0")

    for step, months in enumerate([{"m2": "b"}, {"m1": "aa", "m3": "b", "m4": ""}]):
        usage_df = load(**months)
        updated_tables = update_tables(usage_df, late_df, incremental_dir)
        for rows, rebuilt_rows in zip(
            updated_tables, update_tables(usage_df, late_df, tmp_path / f"fresh-{step}")
        ):
            assert_same_rows(rows, rebuilt_rows)

    performance_rows, history_rows, _ = updated_tables
    assert [row.cover_num for row in performance_rows if row.date == "m1"] == [2]
    assert_same_rows(
        [(row.pkgName, row.first_date, row.last_date) for row in history_rows],
        [("z", "m0", "m0"), ("a", "m1", "m1"), ("b", "m2", "m3")],
    )
    assert file_states(incremental_dir / "performance/date=m0") == unaffected_states
    final_states = file_states(incremental_dir)
    update_tables(usage_df, late_df, incremental_dir)
    assert file_states(incremental_dir) == final_states


def test_history_update_detects_changes_in_in_memory_source(spark, tmp_path):
    history = CatalogHistory(spark, str(tmp_path))
    for package in ("old", "new"):
        history.update(usage_table(spark, [make_record("m", "u1", package)]))
    assert [row.pkgName for row in history.read().collect()] == ["new"]


def test_monthly_history_merges_match_full_build(spark, odd_data, tmp_path):
    usage_df = read_usage(spark, odd_data)
    history = CatalogHistory(spark, str(tmp_path))
    months = MonthIndex.of(usage_df).labels
    assert all([history.merge_month(usage_df, month) for month in months])
    assert not history.merge_month(usage_df, months[-1])
    assert not history.merge_month(usage_df, months[1])
    assert_matches_definition(history.read(), "catalog_history", odd_data)

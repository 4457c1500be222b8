"""End-to-end CLI tests, from shard lists to results."""

import pytest

from playgauge.cli import find_queries, main
from playgauge.jobs.catalog_history import CatalogHistory
from playgauge.jobs.restatement import read_performance
from playgauge.jobs.user_apps import UserAppTable
from playgauge.streaming.catalog import LiveCatalog
from tests.odd_data import generate_edge_case_tables
from tests.support import (
    HEADER,
    assert_matches_definition,
    make_record,
    shard_line,
    usage_table,
    write_data_folder,
    write_shards,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        exit_code = main([str(arg) for arg in args], spark)
        return exit_code, [
            line.split("\t") for line in capsys.readouterr().out.splitlines()
        ]

    return run_command


@pytest.fixture
def sources(run, tmp_path):
    """Write two shards and a manifest for one month, and return the CLI input arguments."""
    shards = {
        "a.csv_1": [HEADER, shard_line("u1")],
        "b.csv_2": [shard_line("u2", code="T101")],
    }
    write_shards(
        tmp_path, {"headered.txt": ["a.csv_1", ""], "headerless.txt": ["b.csv_2"]}
    )
    manifest_args = ["--manifest", tmp_path / "manifest"]
    shard_list_args = [
        "--headered",
        tmp_path / "headered.txt",
        "--headerless",
        tmp_path / "headerless.txt",
    ]
    run("manifest", *manifest_args, "--date", "0131", *shard_list_args)
    return [*manifest_args, "--input", write_shards(tmp_path / "in", shards)]


def test_results_are_reported_and_can_be_exported(run, sources, tmp_path):
    expected_shapes = [["index", "0131", "1", "5"], ["mau", "0131", "1", "6"]]
    options = ["--output", tmp_path / "out", "--results", "mau", "index"]
    assert run("results", *sources, *options) == (0, expected_shapes)

    run("export", "mau", "--input", tmp_path / "out", "--output", tmp_path / "files")
    (file,) = (tmp_path / "files").glob("[!.]*")
    assert file.name == "0131mau.csv"
    header = "type_code,pkgName,active_num,user_num,mau,date"
    assert file.read_text().split() == [header, "T201,game,1,2,0.5,0131"]


def test_loaded_data_can_be_queried(spark, run, sources, tmp_path):
    assert run("load", *sources, "--output", tmp_path / "data") == (0, [])
    run(
        "query",
        "panel_size",
        "--data",
        tmp_path / "data",
        "--output",
        tmp_path / "panel",
    )
    assert spark.read.parquet(str(tmp_path / "panel")).collect() == [(2, "0131")]


@pytest.mark.parametrize(("command", "table"), [("pieces", "perf"), ("watch", "usage")])
def test_pieces_and_watch_write_month_partition(run, sources, tmp_path, command, table):
    assert run(command, *sources, "--output", tmp_path / "out") == (0, [])
    assert list((tmp_path / "out" / table).rglob("date=0131/part-*"))


def test_refresh_reports_action_per_month(run, sources, tmp_path):
    for action in ("added", "unchanged"):
        assert run("refresh", *sources, "--output", tmp_path / "out") == (
            0,
            [["0131", action]],
        )


def test_publish_writes_named_files(run, sources, tmp_path):
    assert run("publish", *sources, "--output", tmp_path / "out") == (0, [])
    assert (
        (tmp_path / "out/mau/0131mau.csv")
        .read_text()
        .endswith("0,T201,game,1,2,0.5,0131\n")
    )


def test_invalid_shard_returns_nonzero_exit_code(run, sources, tmp_path):
    write_shards(tmp_path / "in", {"b.csv_2": ["too,narrow"]})
    expected_statuses = [["0131", "a.csv_1", "ok"], ["0131", "b.csv_2", "wrong_width"]]
    assert run("check", *sources) == (1, expected_statuses)
    expected_progress = [["0131", "refused", "1", "2", "", "", ""]]
    assert run("backfill", *sources, "--output", tmp_path / "out") == (
        1,
        expected_progress,
    )


@pytest.mark.parametrize(
    ("table", "read", "definition"),
    [
        ("performance", read_performance, "restated_performance"),
        ("user_apps", lambda *args: UserAppTable(*args).read(), "merged_user_apps"),
        (
            "catalog_history",
            lambda *args: CatalogHistory(*args).read(),
            "catalog_history",
        ),
    ],
)
def test_update_picks_up_newly_loaded_months(
    spark, run, odd_data, tmp_path, table, read, definition
):
    initial_tables = generate_edge_case_tables()
    initial_tables["app_usage"] = [
        row for row in initial_tables["app_usage"] if row[-1] < "7"
    ]
    for data_dir in (write_data_folder(tmp_path, initial_tables), odd_data):
        assert run(
            "update", table, "--data", data_dir, "--output", tmp_path / "table"
        ) == (0, [])
    assert_matches_definition(
        read(spark, str(tmp_path / "table")), definition, odd_data
    )


def test_stream_processes_available_input_files(spark, run, tmp_path):
    usage_table(spark, [make_record("m", "u1", "game")]).write.parquet(
        str(tmp_path / "feed")
    )
    run("stream", "catalog", "--input", tmp_path / "feed", "--output", tmp_path / "job")
    assert LiveCatalog(spark, str(tmp_path / "job")).read().first().pkgName == "game"


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(query.__doc__ in help_text for query in find_queries().values())

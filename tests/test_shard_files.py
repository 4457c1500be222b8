"""Tests for loading shard files from an input directory. File contents are synthetic."""

import gzip
import re

import pytest

from playgauge.jobs.ingest import read_loaded_usage, run_load
from playgauge.sources import first_lines
from playgauge.sources.delivery import inspect_shards
from playgauge.sources.loading import (
    MonthReport,
    load_month,
    load_months,
    read_load_report,
    read_quarantine,
    scan_shards,
)
from playgauge.sources.manifest import (
    ManifestEntry,
    collect_manifest_entries,
    build_month_manifest,
    read_manifest,
)
from playgauge.sources.shards import EXTRA_NULL_TOKENS_KEY
from tests.support import (
    HEADER,
    assert_same_rows,
    executed_plans,
    shard_line,
    write_shards,
)


def collect_ordered_user_ids(records):
    return [row.tdid for row in records.orderBy("seq").collect()]


def test_input_order_and_line_numbers_are_preserved_across_file_splits(
    spark, configure, tmp_path
):
    users = [f"u{i}" for i in range(900)]
    lines = list(map(shard_line, users))
    shards = {
        "z.csv_1": [""] * 3000 + [HEADER, *lines[:200], 'bro"ken', *lines[200:300]],
        "m.csv_2": [
            *lines[300:550],
            "",
            shard_line("extra") + ",field",
            *lines[550:600],
        ],
        "a.csv_3": lines[600:],
    }
    input_dir = write_shards(tmp_path / "in", shards)
    output_dir = str(tmp_path / "out")
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )

    run_load(
        input_dir,
        build_month_manifest(spark, 20170131, ["z.csv_1"], ["m.csv_2", "a.csv_3"]),
        output_dir,
    )

    loaded = read_loaded_usage(spark, output_dir).select("seq", "tdid")
    assert_same_rows(loaded, enumerate(users, 1))
    assert_same_rows(
        read_quarantine(spark, output_dir).select("path", "line_no", "reason"),
        [("z.csv_1", 3202, "invalid"), ("m.csv_2", 252, "too_long")],
    )
    assert_same_rows(
        read_load_report(spark, output_dir), [("20170131", "loaded", 3, 900, 2, None)]
    )


def test_loads_compressed_part_files_with_more_lines_than_bytes(spark, tmp_path):
    parts = [
        [shard_line("u0")] * 5000 + [shard_line("u1")],
        [shard_line("u1", code="T101")],
    ]
    (tmp_path / "s").mkdir()
    for i, lines in enumerate(parts):
        (tmp_path / f"s/part-{i}.gz").write_bytes(
            gzip.compress("\n".join(lines).encode())
        )

    records = load_month(spark, str(tmp_path), "m", headerless=["s"])

    assert_same_rows(records.select("seq"), zip(range(1, 5003)))
    last_records = records.filter("tdid = 'u1'").select("seq", "type_code")
    assert_same_rows(last_records, [(5001, "T201"), (5002, "T101")])


def test_part_file_can_be_listed_separately_with_different_column_count(
    spark, tmp_path
):
    shards = {"s/0": ["tdid", "u1"], "s/1": ["tdid,pkgName", "u2,game", "u3"]}
    records = load_month(spark, write_shards(tmp_path, shards), "m", ["s", "s/1", "s"])
    assert_same_rows(
        records.select("seq", "tdid"), enumerate("u1 u3 u2 u3 u1 u3".split(), 1)
    )


def test_load_does_not_shuffle_records_and_lists_only_selected_files(spark, tmp_path):
    input_dir = write_shards(
        tmp_path / "in", {"own": [shard_line("u1")], "other": [shard_line("u2")]}
    )
    manifest = build_month_manifest(spark, "1", [], ["own"])
    manifest = manifest.union(build_month_manifest(spark, "2", [], ["other"]))

    with executed_plans(spark) as plans:
        run_load(input_dir, manifest, str(tmp_path / "out"), ["1"])

    record_plans = [plan for plan in plans if "pkgName" in plan and "FileScan" in plan]
    assert len(record_plans) == 2
    assert not re.search(r"\bExchange|Sort", "".join(record_plans))
    assert set(re.findall(rf"{re.escape(input_dir)}([^,\]]*)", "".join(plans))) == {
        "/own"
    }


@pytest.mark.parametrize(
    "direct_files", [0, 100], ids=["opened in tasks", "opened directly"]
)
def test_loads_compressed_multipart_and_windows_format_shards(
    spark, tmp_path, monkeypatch, direct_files
):
    monkeypatch.setattr(first_lines, "DIRECT_FILES", direct_files)
    parts = {
        "parts/part-0": [""],
        "parts/part-99999": [HEADER, shard_line("u3")],
        "parts/part-100000": [shard_line("u4"), HEADER],
        "odd [name] 100%+*.csv_1": [shard_line("u5")],
    }
    input_dir = tmp_path / "in put [1]"
    write_shards(input_dir, parts)
    (input_dir / "windows.csv_1").write_text(
        f"{HEADER}\r\n{shard_line('u1')}\r\n", "utf-8-sig"
    )
    (input_dir / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{shard_line('u2')}".encode())
    )
    headered = ["windows.csv_1", "packed.csv.gz", "parts"]
    headerless = ["odd [name] 100%+*.csv_1"]

    records = load_month(spark, str(input_dir), "m", headered, headerless)

    assert collect_ordered_user_ids(records) == ["u1", "u2", "u3", "u4", "tdid", "u5"]
    assert records.filter("tdid = 'u1'").first().appHash == "#game"


def test_extra_null_tokens_are_configurable(spark, configure, tmp_path):
    input_dir = write_shards(
        tmp_path, {"s": map(shard_line, ["n/a", '"#N/A"', "NA", "none"])}
    )
    configure({EXTRA_NULL_TOKENS_KEY: "n/a,#N/A"})
    assert collect_ordered_user_ids(load_month(spark, input_dir, "m", [], ["s"])) == [
        None
    ] * 3 + ["none"]


def test_invalid_shard_rejects_only_its_own_month(spark, scratch, tmp_path, caplog):
    shards = {
        "good": [shard_line("u1")],
        "wide": [shard_line("u2") + ",8"],
        "empty": [],
    }
    manifest = build_month_manifest(
        spark, "bad", ["empty"], ["good", "wide", "lost"]
    ).union(build_month_manifest(spark, "fine", [], ["good", "good"]))

    result = load_months(write_shards(tmp_path, shards), manifest, None, scratch)

    expected_error = "empty: absent; wide: wrong_width; lost: absent"
    assert result.report == [
        MonthReport("bad", "refused", 4, None, None, expected_error),
        MonthReport("fine", "loaded", 2, 2, 0, None),
    ]
    assert_same_rows(result.records.select("date", "tdid"), [("fine", "u1")] * 2)
    assert expected_error in caplog.text


@pytest.mark.parametrize(
    ("names", "message"), [([], "no shards"), (["lost"], "lost: absent")]
)
def test_load_month_raises_on_missing_shards(spark, tmp_path, names, message):
    with pytest.raises(ValueError, match=message):
        load_month(spark, str(tmp_path), "m", names)


def test_load_reads_only_files_of_selected_month(spark, scratch, tmp_path):
    # The second shard is not valid gzip, so opening it would fail.
    input_dir = write_shards(tmp_path, {"a": [shard_line("u1")], "b.gz": ["not gzip"]})
    manifest = build_month_manifest(spark, "1", [], ["a"]).union(
        build_month_manifest(spark, "2", [], ["b.gz"])
    )
    assert collect_ordered_user_ids(
        load_months(input_dir, manifest, ["1"], scratch).records
    ) == ["u1"]


def test_headers_are_matched_by_name_in_each_file(spark, tmp_path, caplog):
    shards = {
        "a": ["pkgName,extra,tdid", "p1,x,007"],
        "b": ["tdid,PKGNAME,is_active", "7,p2,1.0"],
    }
    df = scan_shards(
        spark, write_shards(tmp_path, shards), ["b", "a", "b", "c"], has_header=True
    )
    assert_same_rows(
        df.select("path", "row_no", "tdid", "pkgName", "is_active"),
        [("a", 1, "007", "p1", None), ("b", 1, "7", None, True)],
    )
    assert "shard c skipped: absent" in caplog.text


def test_rejects_hidden_files_that_spark_would_skip(spark, tmp_path):
    input_dir = write_shards(
        tmp_path, dict.fromkeys(["_t", "a/.t", "_s/0"], [shard_line("u1")])
    )
    entries = [
        ManifestEntry("m", name, False, 0)
        for name in ("_t", "a/.t", "_s", "_lost", "", "..")
    ]
    shards = inspect_shards(spark, input_dir, entries)
    assert [shard.status for shard in shards] == ["hidden_name"] * 2 + ["ok"] + [
        "absent"
    ] * 3
    assert shards[0].refused


def test_csv_manifest_entries_are_sorted_in_input_order(spark, tmp_path):
    lines = [
        "date,path,has_header,position",
        "01,c,false,0",
        "01,a,true,10",
        "01,b,true,9",
    ]
    manifest = read_manifest(spark, write_shards(tmp_path, {"m.csv": lines}) + "/m.csv")
    assert collect_manifest_entries(manifest) == [
        ManifestEntry("01", "b", True, 0),
        ManifestEntry("01", "a", True, 1),
        ManifestEntry("01", "c", False, 2),
    ]


def test_manifest_supports_many_entries(spark):
    columns = [
        "'m' AS date",
        "string(id) AS path",
        "false AS has_header",
        "id AS position",
    ]
    entries = collect_manifest_entries(spark.range(200_000).selectExpr(*columns))
    assert entries[-1] == ManifestEntry("m", "199999", False, 199_999)

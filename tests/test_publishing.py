"""Tests that published CSV files can be read as standalone files."""

import csv

from playgauge.jobs.publishing import publish_results, read_published
from playgauge.plans.joins import create_local_table
from playgauge.schema import MANIFEST_SCHEMA
from playgauge.sources.loading import get_accepted_months
from tests.support import file_states, shard_line, write_shards

SPECIAL_CHARS_LABEL = "_2023/03: a+b 5% [x]"
SHARDS = {
    "jan": [
        shard_line("u1", code="T101"),
        'u1,"z, ""the"" game",true,,T201,1,#z',
        "u2,é,false,Puzzle,T201,1,",
        "u2,Z,true,Puzzle,T201,1,#Z",
    ],
    "no-games": [shard_line("u1", code="T101")],
    "one-game": [shard_line("u1")],
}
MANIFEST_ENTRIES = [
    ("01", "jan", False, 0),
    ("02", "no-games", False, 0),
    ("04", "lost", False, 0),
    (SPECIAL_CHARS_LABEL, "one-game", False, 0),
]


def read_csv_rows(path):
    with path.open(encoding="utf-8", newline="") as stream:
        return list(csv.reader(stream))


def test_files_are_standalone_and_rerun_overwrites_only_selected_months(
    spark, tmp_path
):
    input_dir = write_shards(tmp_path / "in", SHARDS)
    output_dir = tmp_path / "out"
    manifest = create_local_table(spark, MANIFEST_ENTRIES, MANIFEST_SCHEMA)

    months = get_accepted_months(publish_results(input_dir, manifest, str(output_dir)))

    assert months == ["01", "02", SPECIAL_CHARS_LABEL]
    assert read_csv_rows(output_dir / "perf/01perf.csv") == [
        ",type_code,pkgName,active_num,cover_num,user_num,mau,coverage,date".split(","),
        ["0", "T201", "Z", "1", "1", "2", "0.5", "0.5", "01"],
        ["1", "T201", 'z, "the" game', "1", "1", "2", "0.5", "0.5", "01"],
        ["2", "T201", "é", "", "1", "2", "", "0.5", "01"],
    ]
    assert read_csv_rows(output_dir / "index/01index.csv")[1:] == [
        ["1", "", "T201", 'z, "the" game', "#z", "01"],
        ["2", "Puzzle", "T201", "é", "", "01"],
        ["3", "Puzzle", "T201", "Z", "#Z", "01"],
    ]
    assert len(read_csv_rows(output_dir / "gamedemand02.csv")) == 1
    files = {
        row.file for row in read_published(spark, str(output_dir), months).collect()
    }
    assert len(files) == 12 and f"mau/{SPECIAL_CHARS_LABEL}mau.csv" in files

    def get_published_mtimes():
        states = file_states(output_dir).items()
        non_part_files = (
            (path, mtime) for path, mtime in states if not path.name.startswith("part-")
        )
        return {path: mtime for path, mtime in non_part_files if path.suffix == ".csv"}

    before = get_published_mtimes()
    write_shards(tmp_path / "in", {"no-games": SHARDS["one-game"]})
    publish_results(input_dir, manifest, str(output_dir), months=["02"])

    after = get_published_mtimes()
    assert len(before) == 18 and after.keys() == before.keys()
    assert [
        read_csv_rows(path)[1][-1] for path in after if after[path] != before[path]
    ] == ["02"] * 6
    assert read_published(spark, str(output_dir), ["02"]).count() == 6
    assert not list(output_dir.glob("_publishing*"))

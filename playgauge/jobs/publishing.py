"""Publish each month's six results as standalone, named CSV files.

The results are computed across the cluster, then each file is written by a single task. File size
depends on the month's game catalog, not on the number of users or records.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, replace, row_number, url_decode
from pyspark.sql.types import StructType

from playgauge.files import FileSystem, escape_glob
from playgauge.functions.csv_fields import Dialect, format_record
from playgauge.jobs.results import RESULTS, build_result_tables
from playgauge.operators.audiences import game_rows
from playgauge.plans.concurrency import map_in_threads, run_concurrently
from playgauge.plans.joins import create_local_table
from playgauge.plans.months import MonthIndex
from playgauge.plans.scratch import ScratchDir
from playgauge.sources.loading import MonthReport, load_months, write_findings
from playgauge.sources.monthly import read_csv

# The (prefix, suffix) around the month label in each result's file path.
_FILE_NAMES = {
    "perf": ("perf/", "perf.csv"),
    "mau": ("mau/", "mau.csv"),
    "cover": ("cover/", "cover.csv"),
    "gamedemand": ("gamedemand", ".csv"),
    "demand_category": ("demand_category/", "demandcategory.csv"),
    "index": ("index/", "index.csv"),
}
# Month label characters that would allow path traversal, hide the file or make its name invalid.
_UNSAFE_FILENAME_PATTERN = re.compile(r"\A[_.]|[\x00-\x1f%/:\\]")
_LEADING_COLUMNS = ("file", "row_no", "date", "type", "type_code", "pkgName", "appHash")


def publish_results(
    input_folder: str,
    manifest: DataFrame,
    output_folder: str,
    months: Sequence[str] | None = None,
    dialect: Dialect = Dialect(),
) -> list[MonthReport]:
    """Load the given months (default: all) and write six files for each accepted month.

    Every file has a header, even when empty, and keeps ``date`` as a column. The unnamed first
    column is a zero-based row number ordered by category code and package. In the ``index`` result
    it is instead the position of the entry's first record in the month's input. Files are renamed
    into place only once complete, and files of other months are left unchanged.
    """
    spark = manifest.sparkSession
    with ScratchDir(spark, "publish") as scratch:
        load_result = load_months(input_folder, manifest, months, scratch, dialect)
        tables = _build_numbered_results(load_result.records, scratch)
        writes = [
            partial(
                _write_files,
                spark,
                tables,
                output_folder,
                MonthIndex(tuple(load_result.months)),
            ),
            partial(
                write_findings, load_result.report, load_result.dropped, output_folder
            ),
        ]
        run_concurrently(spark, writes)
    return load_result.report


def read_published(
    spark: SparkSession, output_folder: str, months: Sequence[str]
) -> DataFrame:
    """Union the months' published files, with ``file`` and ``row_no``. Missing columns are null."""

    def read_result_files(name: str) -> DataFrame:
        paths = [
            escape_glob(f"{output_folder}/{file_name(name, month)}") for month in months
        ]
        df = read_csv(spark, paths, f"row_no bigint, {RESULTS[name].schema}")
        folder = "".join(_FILE_NAMES[name][0].rpartition("/")[:2])
        # Decode twice because Spark percent-encodes the name again in the file metadata.
        decoded_name = _percent_decode(_percent_decode(col("_metadata.file_name")))
        return df.withColumn("file", concat(lit(folder), decoded_name))

    df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(read_result_files, RESULTS),
    )
    return df.select(*dict.fromkeys([*_LEADING_COLUMNS, *df.columns]))


def file_name(result_name: str, month: str) -> str:
    """Return a file's path relative to the output folder, percent-encoding unsafe characters."""
    prefix, suffix = _FILE_NAMES[result_name]
    return (
        prefix
        + _UNSAFE_FILENAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", month)
        + suffix
    )


def _build_numbered_results(
    records: DataFrame, scratch: ScratchDir
) -> dict[str, DataFrame]:
    tables = build_result_tables(records, RESULTS.keys() - {"index"}, scratch)
    for name, table in tables.items():
        month_window = Window.partitionBy("date").orderBy(*RESULTS[name].sort_by)
        tables[name] = table.withColumn("row_no", row_number().over(month_window) - 1)
    index_groups = game_rows(records, "pkgName").groupBy(*_get_result_columns("index"))
    return {**tables, "index": index_groups.agg((F.min("seq") - 1).alias("row_no"))}


def _write_files(
    spark: SparkSession, tables: dict[str, DataFrame], folder: str, months: MonthIndex
) -> None:
    """Write all files to a staging folder in one job, then rename each to its final path."""
    files = [(name, month) for name in tables for month in months.labels]
    if not files:
        return
    headers = [
        (i, -1, ",".join(["", *_get_result_columns(name)]))
        for i, (name, _) in enumerate(files)
    ]
    lines_df = create_local_table(
        spark, headers, "file_no int, row_no bigint, line string"
    )
    for table_index, (name, table) in enumerate(tables.items()):
        line = format_record(
            [col(column) for column in ("row_no", *_get_result_columns(name))]
        )
        file_no = table_index * len(months) + months.position()
        lines_df = lines_df.union(table.select(file_no, "row_no", line))

    fs = FileSystem(spark, folder)
    with ScratchDir(spark, "_publishing", within=folder) as staging:
        staging_path = staging.new_path()
        (
            lines_df.repartition(len(files), "file_no")
            .sortWithinPartitions("file_no", "row_no")
            .drop("row_no")
            .write.save(
                staging_path, "text", partitionBy="file_no", maxRecordsPerFile=0
            )
        )

        def commit_file(file_no: int) -> None:
            partition_dir = f"{staging_path}/file_no={file_no}"
            target = f"{folder}/{file_name(*files[file_no])}"
            (part_file,) = fs.names(partition_dir)
            fs.replace(f"{partition_dir}/{part_file}", target)

        map_in_threads(commit_file, range(len(files)))


def _get_result_columns(result_name: str) -> list[str]:
    return StructType.fromDDL(RESULTS[result_name].schema).names


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))

"""Resumable multi-month backfill of the performance job, tracked in a progress journal."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import batched
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from playgauge.files import FileSystem
from playgauge.functions.csv_fields import Dialect
from playgauge.jobs.results import write_result
from playgauge.operators.performance import game_performance, panel_size
from playgauge.plans.concurrency import run_concurrently
from playgauge.plans.joins import create_local_table
from playgauge.plans.months import MonthIndex
from playgauge.plans.scratch import ScratchDir
from playgauge.sources.journal import Journal
from playgauge.sources.loading import (
    REPORT_SCHEMA,
    LoadResult,
    load_months,
    write_findings,
)

PROGRESS_SCHEMA = (
    "date string, status string, run_no bigint, shard_num bigint, input_rows bigint, "
    "user_num bigint, result_rows bigint"
)


def run_backfill(
    input_folder: str,
    manifest: DataFrame,
    output_folder: str,
    months_per_step: int = 1,
    stop_after: int | None = None,
    max_concurrent_steps: int = 4,
    dialect: Dialect = Dialect(),
) -> Sequence[str]:
    """Process the pending months in lexicographic order and return them.

    A month is pending until it is rejected or its files under ``perf/`` are complete, so a month
    left partially written by an interrupted run is rewritten. ``stop_after`` limits the number of
    months processed in this run.

    Each step loads ``months_per_step`` months and records its progress as soon as they are written.
    Steps run concurrently, and a failed step ends the run without rolling back the others.
    """
    spark = manifest.sparkSession
    journal = _get_progress_journal(spark, output_folder)
    pending = MonthIndex.of(manifest.join(journal.read(), "date", "left_anti")).labels
    if not pending:
        return ()
    run_no = _register_run(spark, output_folder)
    write_lock = Lock()

    def process_months(months: Sequence[str]) -> None:
        with ScratchDir(spark, "backfill") as scratch:
            load_result = load_months(input_folder, manifest, months, scratch, dialect)
            performance_df = scratch.save(game_performance(load_result.records))
            progress_rows = _build_progress_rows(
                load_result, performance_df, run_no
            ).collect()
            writes = [
                partial(
                    write_result,
                    performance_df,
                    output_folder,
                    "perf",
                    load_result.months,
                ),
                partial(
                    write_findings,
                    load_result.report,
                    load_result.dropped,
                    output_folder,
                ),
            ]
            # Concurrent writes to the same folder would delete each other's temporary files.
            with write_lock:
                run_concurrently(spark, writes)
                journal.append(
                    create_local_table(spark, progress_rows, PROGRESS_SCHEMA)
                )

    for steps in batched(
        batched(pending[:stop_after], months_per_step), max_concurrent_steps
    ):
        run_concurrently(spark, [partial(process_months, months) for months in steps])
    return pending[:stop_after]


def read_progress(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return one row per processed month, with status ``done`` (and its counts) or ``refused``."""
    return _get_progress_journal(spark, output_folder).read().drop("revision")


def _get_progress_journal(spark: SparkSession, output_folder: str) -> Journal:
    return Journal(spark, f"{output_folder}/progress", PROGRESS_SCHEMA, by_month=False)


def _register_run(spark: SparkSession, output_folder: str) -> int:
    """Allocate the next run number. It is consumed even if the run completes no months."""
    fs = FileSystem(spark, output_folder)
    run_no = len(fs.names(f"{output_folder}/runs")) + 1
    fs.touch(f"{output_folder}/runs/{run_no}")
    return run_no


def _build_progress_rows(
    load_result: LoadResult, performance_df: DataFrame, run_no: int
) -> DataFrame:
    is_loaded = col("status") == "loaded"

    def get_count_if_loaded(count_col: str) -> Column:
        return when(is_loaded, coalesce(count_col, lit(0)))

    return (
        create_local_table(
            performance_df.sparkSession, load_result.report, REPORT_SCHEMA
        )
        .join(panel_size(load_result.records), "date", "left")
        .join(performance_df.groupBy("date").count(), "date", "left")
        .select(
            "date",
            when(is_loaded, "done").otherwise("refused").alias("status"),
            lit(run_no).cast("long").alias("run_no"),
            "shard_num",
            get_count_if_loaded("record_num").alias("input_rows"),
            get_count_if_loaded("user_num").alias("user_num"),
            get_count_if_loaded("count").alias("result_rows"),
        )
    )

"""Entry points that run the jobs on the tables in a data folder.

Each job writes to a new folder under ``spark.checkpoint.dir`` and returns the stored output.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from playgauge.jobs import backfill, ingest, pieces, publishing, restatement, results
from playgauge.jobs.catalog_history import CatalogHistory
from playgauge.jobs.refresh import StoredTables
from playgauge.jobs.user_apps import UserAppTable
from playgauge.plans.months import MonthIndex
from playgauge.plans.scratch import ScratchDir, new_scratch_path
from playgauge.sources.archive import restore_shards
from playgauge.sources.loading import get_accepted_months, read_load_report
from playgauge.sources.tables import (
    read_late_usage,
    read_shard_lines,
    read_shard_manifest,
    read_usage,
)


def job_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``perf/`` from shards: the shares of all users who have and who played each game."""
    return _run_one_result(spark, data_dir, "perf")


def job_mau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``mau/`` from shards: each game's active users and their share of all users."""
    return _run_one_result(spark, data_dir, "mau")


def job_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``cover/`` from shards: the users who have each game and their share of all users."""
    return _run_one_result(spark, data_dir, "cover")


def job_game_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``gamedemand/`` from shards: app statistics for each game's users."""
    return _run_one_result(spark, data_dir, "gamedemand")


def job_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``demand_category/`` from shards: app statistics for each game category's users."""
    return _run_one_result(spark, data_dir, "demand_category")


def job_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``index/`` from shards: the mapping of packages and hashes to game categories."""
    return _run_one_result(spark, data_dir, "index")


def job_all_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all six results for all months from one load and return their row and column counts."""
    with _prepare_job_arguments(spark, data_dir) as (input_dir, manifest, output_dir):
        report = results.run_results(input_dir, manifest, output_dir)
    return results.get_result_shapes(
        spark, output_dir, list(results.RESULTS), get_accepted_months(report)
    )


def job_publish_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each month's six results as standalone, named CSV files and read them back."""
    with _prepare_job_arguments(spark, data_dir) as (input_dir, manifest, output_dir):
        report = publishing.publish_results(input_dir, manifest, output_dir)
    return publishing.read_published(spark, output_dir, get_accepted_months(report))


def job_backfill_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a backfill after half of the months, resume it and return its progress journal."""
    with _prepare_job_arguments(spark, data_dir) as (input_dir, manifest, output_dir):
        backfill.run_backfill(
            input_dir,
            manifest,
            output_dir,
            stop_after=len(MonthIndex.of(manifest)) // 2,
        )
        backfill.run_backfill(input_dir, manifest, output_dir)
    return backfill.read_progress(spark, output_dir)


def job_month_in_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return game performance merged from separate batches of headered and headerless shards."""
    with _prepare_job_arguments(spark, data_dir) as (input_dir, manifest, output_dir):
        pieces.run_in_batches(input_dir, manifest, output_dir)
    return results.read_result(spark, output_dir, "perf")


def job_manifest_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's refresh action after headerless shards are added to the manifest."""
    with _prepare_job_arguments(spark, data_dir) as (input_dir, manifest, output_dir):
        tables = StoredTables(spark, output_dir)
        tables.refresh(input_dir, manifest.filter("has_header"))
        return tables.report(tables.refresh(input_dir, manifest))


def load_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all shards in the manifest into one typed usage table that records input order."""
    with _prepare_job_arguments(spark, data_dir) as (input_dir, manifest, output_dir):
        ingest.run_load(input_dir, manifest, output_dir)
    return ingest.read_loaded_usage(spark, output_dir)


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's record and dropped-line counts or rejection reason; write no results."""
    with _prepare_job_arguments(spark, data_dir) as (input_dir, manifest, output_dir):
        results.run_results(input_dir, manifest, output_dir, results=[])
    return read_load_report(spark, output_dir)


def restate_late_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the months with late-arriving records and return the stored performance table."""
    usage = read_usage(spark, data_dir)
    late = read_late_usage(spark, data_dir)
    output_dir = new_scratch_path(spark, "performance")
    restatement.update_performance(usage, late.limit(0), output_dir)
    return restatement.update_performance(usage, late, output_dir)


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that gain users from late-arriving records, with their rate changes."""
    late = read_late_usage(spark, data_dir)
    return restatement.restatement_impact(read_usage(spark, data_dir), late)


def upsert_user_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the late-arriving records into the user-app table and return it."""
    table = UserAppTable(spark, new_scratch_path(spark, "user-apps"))
    table.update(read_usage(spark, data_dir), read_late_usage(spark, data_dir))
    return table.read()


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog history from the earlier months, merge in the latest and return it."""
    history = CatalogHistory(spark, new_scratch_path(spark, "catalog-history"))
    history.update(read_usage(spark, data_dir))
    return history.read()


@contextmanager
def _prepare_job_arguments(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[str, DataFrame, str]]:
    """Yield a temporary folder of restored shard files, their manifest and a new output folder."""
    with ScratchDir(spark, "shards") as scratch:
        input_dir = restore_shards(read_shard_lines(spark, data_dir), scratch)
        yield input_dir, read_shard_manifest(spark, data_dir), new_scratch_path(
            spark, "output"
        )


def _run_one_result(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    with _prepare_job_arguments(spark, data_dir) as (input_dir, manifest, output_dir):
        results.run_results(input_dir, manifest, output_dir, [name])
    return results.read_result(spark, output_dir, name)

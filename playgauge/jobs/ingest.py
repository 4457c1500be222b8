"""Ingestion job that loads CSV shards into a typed usage table partitioned by date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playgauge.functions.csv_fields import Dialect
from playgauge.plans.concurrency import run_concurrently
from playgauge.plans.scratch import ScratchDir
from playgauge.schema import LOADED_USAGE_SCHEMA
from playgauge.sources.loading import MonthReport, load_months, write_findings
from playgauge.sources.monthly import read_monthly_table, write_monthly_table
from playgauge.sources.tables import USAGE_TABLE


def run_load(
    input_folder: str,
    manifest: DataFrame,
    output_folder: str,
    months: Sequence[str] | None = None,
    dialect: Dialect = Dialect(),
) -> list[MonthReport]:
    """Load the given months (default: all) so the output folder can be used as a data folder.

    ``seq`` numbers each month's records from 1 in input order, and dropped lines are written to
    ``quarantine/``. Only the given months are read, and only their partitions are overwritten.
    """
    spark = manifest.sparkSession
    table_path = f"{output_folder}/{USAGE_TABLE}"
    with ScratchDir(spark, "load") as scratch:
        load_result = load_months(input_folder, manifest, months, scratch, dialect)
        writes = [
            lambda: write_monthly_table(
                load_result.records, table_path, load_result.months
            ),
            lambda: write_findings(
                load_result.report, load_result.dropped, output_folder
            ),
        ]
        run_concurrently(spark, writes)
    return load_result.report


def read_loaded_usage(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the usage table written by ``run_load``. It is valid input for every operator."""
    return read_monthly_table(
        spark, f"{output_folder}/{USAGE_TABLE}", LOADED_USAGE_SCHEMA
    )

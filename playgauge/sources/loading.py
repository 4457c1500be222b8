"""Load whole months, or individual lists of shards, from an input directory."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playgauge.functions.csv_fields import Dialect
from playgauge.plans.joins import create_local_table
from playgauge.plans.scratch import ScratchDir, materialize
from playgauge.schema import FIELD_NAMES, QUARANTINE_SCHEMA
from playgauge.sources.delivery import Shard, inspect_shards
from playgauge.sources.manifest import (
    ManifestEntry,
    collect_manifest_entries,
    build_month_manifest,
)
from playgauge.sources.monthly import (
    read_monthly_csv,
    read_monthly_table,
    write_monthly_csv,
    write_monthly_table,
)
from playgauge.sources.shards import read_shards

logger = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "date string, status string, shard_num bigint, record_num bigint, dropped_num bigint, "
    "problem string"
)


class MonthReport(NamedTuple):
    """A month's load outcome: ``loaded`` with row counts, or ``refused`` with the reason."""

    date: str
    status: str
    shard_num: int
    record_num: int | None
    dropped_num: int | None
    problem: str | None


@dataclass(frozen=True)
class LoadResult:
    """The records and dropped lines of the accepted months, and a report for every month.

    ``traced`` holds the records with the ``line_no`` at which each starts in its source file.
    """

    traced: DataFrame
    dropped: DataFrame
    report: list[MonthReport]

    @property
    def records(self) -> DataFrame:
        return self.traced.drop("line_no")

    @property
    def months(self) -> list[str]:
        return get_accepted_months(self.report)


def get_accepted_months(report: Sequence[MonthReport]) -> list[str]:
    """Return the months in the report that were not rejected."""
    return [month.date for month in report if month.status == "loaded"]


def filter_accepted_shards(shards: Sequence[Shard]) -> list[Shard]:
    """Exclude every month with a rejected shard, since a partial month would give wrong rates."""
    rejected_months = {shard.entry.date for shard in shards if shard.refused}
    return [shard for shard in shards if shard.entry.date not in rejected_months]


def load_months(
    input_dir: str,
    manifest: DataFrame,
    months: Sequence[str] | None,
    scratch: ScratchDir,
    dialect: Dialect = Dialect(),
) -> LoadResult:
    """Parse the shards of the given months, or all months. The DataFrames read from ``scratch``."""
    spark = manifest.sparkSession
    shards = inspect_shards(
        spark, input_dir, collect_manifest_entries(manifest, months), dialect
    )
    parsed = read_shards(spark, filter_accepted_shards(shards), scratch, dialect)
    report = build_month_reports(shards, parsed.counts.collect())
    return LoadResult(parsed.records.drop("file_id"), parsed.dropped, report)


def load_records_with_lineage(
    input_dir: str,
    manifest: DataFrame,
    months: Sequence[str] | None = None,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Load the accepted months' records, each with its source shard and starting ``line_no``."""
    with ScratchDir(manifest.sparkSession, "load") as scratch:
        return materialize(
            load_months(input_dir, manifest, months, scratch, dialect).traced, "traced"
        )


def load_month(
    spark: SparkSession,
    input_dir: str,
    date: str | int,
    headered: Sequence[str] = (),
    headerless: Sequence[str] = (),
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Load one month's usage records from its headered and headerless shards, for notebook use.

    Raises ``ValueError`` if there are no shards or the month is rejected.
    """
    manifest = build_month_manifest(spark, date, headered, headerless)
    with ScratchDir(spark, "load") as scratch:
        result = load_months(input_dir, manifest, [str(date)], scratch, dialect)
        if not result.months:
            raise ValueError(f"month {date} refused: {result.report[0].problem}")
        return materialize(result.records, "month")


def build_month_reports(
    shards: Sequence[Shard], counts: Sequence[tuple[str, int, int]]
) -> list[MonthReport]:
    """Aggregate ``ParsedShards.counts`` rows by month, and log rejections and dropped lines."""
    record_counts = Counter()
    dropped_counts = Counter()
    errors = {}
    for date, record_num, dropped_num in counts:
        record_counts[date] += record_num
        dropped_counts[date] += dropped_num
    for shard in shards:
        if shard.refused:
            errors.setdefault(shard.entry.date, []).append(
                f"{shard.entry.path}: {shard.status}"
            )

    report = []
    for date, shard_num in Counter(shard.entry.date for shard in shards).items():
        if date in errors:
            reason = "; ".join(errors[date])
            logger.warning("month %s refused: %s", date, reason)
            report.append(MonthReport(date, "refused", shard_num, None, None, reason))
            continue
        if dropped_counts[date]:
            logger.warning(
                "month %s: %d malformed lines dropped", date, dropped_counts[date]
            )
        report.append(
            MonthReport(
                date,
                "loaded",
                shard_num,
                record_counts[date],
                dropped_counts[date],
                None,
            )
        )
    return report


def write_findings(
    report: Sequence[MonthReport],
    dropped: DataFrame,
    output_dir: str,
    withdrawn: Sequence[str] = (),
) -> None:
    """Write the load report to ``load_report/`` and the dropped lines to ``quarantine/``.

    A rejected month keeps the quarantined lines from its last successful load, unless it is listed
    in ``withdrawn``.
    """
    report_df = create_local_table(dropped.sparkSession, report, REPORT_SCHEMA)
    write_monthly_csv(report_df, f"{output_dir}/load_report")
    months_to_overwrite = [*get_accepted_months(report), *withdrawn]
    write_monthly_table(dropped, f"{output_dir}/quarantine", months_to_overwrite)


def read_load_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the report for each month's latest load."""
    return read_monthly_csv(spark, f"{output_dir}/load_report", REPORT_SCHEMA)


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the lines dropped by each month's latest load, with file, line number and reason."""
    return read_monthly_table(spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA)


def scan_shards(
    spark: SparkSession,
    input_dir: str,
    names: Sequence[str],
    has_header: bool,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Read each distinct named shard independently, numbering its records in ``row_no``.

    Columns are mapped to the usage fields by name for headered shards and by position for
    headerless ones. Missing or rejected shards are logged and skipped.
    """
    # Treat each shard as a separate month so that its records are numbered from 1.
    entries = [ManifestEntry(name, name, has_header, 0) for name in sorted(set(names))]
    shards = inspect_shards(spark, input_dir, entries, dialect)
    for shard in shards:
        if shard.refused:
            logger.warning("shard %s skipped: %s", shard.entry.path, shard.status)
    with ScratchDir(spark, "scan") as scratch:
        parsed = read_shards(spark, filter_accepted_shards(shards), scratch, dialect)
        records = parsed.records.select(
            "path", col("seq").alias("row_no"), *FIELD_NAMES
        )
        return materialize(records, "scan")

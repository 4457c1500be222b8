"""Incremental refresh that keeps the stored tables in sync with a changing manifest."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from playgauge.files import FileSystem
from playgauge.functions.csv_fields import Dialect
from playgauge.jobs.catalog_history import CatalogHistory
from playgauge.jobs.ingest import read_loaded_usage
from playgauge.jobs.results import read_result, write_result
from playgauge.jobs.user_apps import UserAppTable
from playgauge.operators.performance import game_performance
from playgauge.plans.concurrency import run_concurrently
from playgauge.plans.joins import create_local_table
from playgauge.plans.scratch import ScratchDir
from playgauge.schema import USAGE_SCHEMA
from playgauge.sources.journal import Journal
from playgauge.sources.loading import (
    LoadResult,
    MonthReport,
    load_months,
    write_findings,
)
from playgauge.sources.manifest import collect_manifest_entries
from playgauge.sources.monthly import write_monthly_table
from playgauge.sources.shards import null_tokens
from playgauge.sources.tables import USAGE_TABLE

_SOURCES_SCHEMA = (
    "date string, status string, entries array<struct<path: string, has_header: boolean>>, "
    "quoted_line_breaks boolean, null_tokens array<string>"
)


class _MonthSource(NamedTuple):
    """The ordered manifest entries and CSV parsing options that determine a month's records."""

    entries: list[tuple[str, bool]]
    quoted_line_breaks: bool
    null_tokens: list[str]


class _MonthState(NamedTuple):
    """A month's source and status: ``loaded``, ``refused``, or ``changing`` during an overwrite."""

    status: str
    source: _MonthSource


class StoredTables:
    """The usage table and its three derived tables, stored in one folder.

    The folder contains ``app_usage.parquet``, so it can be used as a data folder. The derived
    tables are ``perf/``, ``catalog_history/`` and ``user_apps/``. ``sources/`` tracks each month's
    lineage.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._sources = Journal(
            spark, f"{folder}/sources", _SOURCES_SCHEMA, by_month=False
        )
        self.history = CatalogHistory(spark, f"{folder}/catalog_history")
        self.user_apps = UserAppTable(spark, f"{folder}/user_apps")

    def refresh(
        self, input_folder: str, manifest: DataFrame, dialect: Dialect = Dialect()
    ) -> dict[str, str]:
        """Update every table to match a full rebuild and return the action taken for each month.

        A stored month that is now rejected or missing from the manifest is ``withdrawn`` from all
        tables. Other months are ``refused``, ``added``, ``reloaded`` or ``unchanged``. Shards of
        unchanged months are not read, so a corrected shard needs a new name. Rejected months are
        retried on every run.

        Months are marked ``changing`` before they are overwritten, so after an interruption the
        next run reprocesses them even if the manifest has been reverted.
        """
        old_states = self._states()
        sources = _get_manifest_sources(manifest, dialect)
        new_states = {
            date: _MonthState("loaded", source) for date, source in sources.items()
        }
        pending = [date for date in sources if old_states.get(date) != new_states[date]]
        with ScratchDir(self._spark, "refresh") as scratch:
            load_result = load_months(input_folder, manifest, pending, scratch, dialect)
            rejected = set(pending) - set(load_result.months)
            stored = {
                date for date, state in old_states.items() if state.status != "refused"
            }
            withdrawn = sorted(stored - (sources.keys() - rejected))
            new_states |= {
                date: _MonthState("refused", sources[date]) for date in rejected
            }
            if new_states != old_states or not self._sources.revisions():
                all_states = old_states | new_states
                in_progress_states = {
                    date: all_states[date]._replace(status="changing")
                    for date in (*load_result.months, *withdrawn)
                }
                self._record(old_states | in_progress_states)
                self._replace(
                    load_result, withdrawn, sorted(old_states.keys() - sources.keys())
                )
                self._record(new_states)
        return {
            **dict.fromkeys(sources, "unchanged"),
            **{
                date: "reloaded" if date in old_states else "added"
                for date in load_result.months
            },
            **dict.fromkeys(rejected, "refused"),
            **dict.fromkeys(withdrawn, "withdrawn"),
        }

    def records(self) -> DataFrame:
        """Return the usage records of the accepted months."""
        return read_loaded_usage(self._spark, self._folder)

    def performance(self) -> DataFrame:
        """Return the game performance of the accepted months."""
        return read_result(self._spark, self._folder, "perf")

    def report(self, actions: Mapping[str, str]) -> DataFrame:
        """Join the actions from ``refresh`` with each month's current row counts and totals."""
        history_df = self.history.read()
        row_count = count("*")
        count_dfs = [
            self.records().groupBy("date").agg(row_count.alias("input_rows")),
            self.user_apps.read().groupBy("date").agg(row_count.alias("user_app_rows")),
            self.performance()
            .groupBy("date")
            .agg(
                row_count.alias("perf_rows"),
                F.sum("cover_num").alias("cover_sum"),
                F.sum("active_num").alias("active_sum"),
            ),
            history_df.groupBy(col("first_date").alias("date")).agg(
                row_count.alias("history_starts")
            ),
            history_df.groupBy(col("last_date").alias("date")).agg(
                row_count.alias("history_ends")
            ),
        ]
        actions_df = create_local_table(
            self._spark, list(actions.items()), "date string, action string"
        )
        return reduce(
            partial(DataFrame.join, on="date", how="left"), count_dfs, actions_df
        ).fillna(0)

    def _replace(
        self, load_result: LoadResult, withdrawn: Sequence[str], unlisted: Sequence[str]
    ) -> None:
        spark = self._spark
        folder = self._folder
        months = [*load_result.months, *withdrawn]
        for table_name in (USAGE_TABLE, "perf"):
            FileSystem(spark, folder).make_folder(f"{folder}/{table_name}")

        def write_usage_and_downstream_tables() -> None:
            write_monthly_table(load_result.records, f"{folder}/{USAGE_TABLE}", months)
            usage = self.records()
            empty_late_df = create_local_table(spark, [], USAGE_SCHEMA)
            updates = [
                partial(self.history.update, usage),
                partial(self.user_apps.update, usage, empty_late_df),
            ]
            run_concurrently(spark, updates)

        unlisted_reports = [
            MonthReport(date, "unlisted", 0, None, None, None) for date in unlisted
        ]
        writes = [
            write_usage_and_downstream_tables,
            partial(
                write_result,
                game_performance(load_result.records),
                folder,
                "perf",
                months,
            ),
            partial(
                write_findings,
                [*load_result.report, *unlisted_reports],
                load_result.dropped,
                folder,
                withdrawn,
            ),
        ]
        run_concurrently(spark, writes)

    def _states(self) -> dict[str, _MonthState]:
        rows = self._sources.read_last().collect()
        return {
            date: _MonthState(status, _MonthSource(*source))
            for date, status, *source in rows
        }

    def _record(self, states: Mapping[str, _MonthState]) -> None:
        rows = [(date, status, *source) for date, (status, source) in states.items()]
        self._sources.append(
            create_local_table(self._spark, rows, _SOURCES_SCHEMA).coalesce(1)
        )


def _get_manifest_sources(
    manifest: DataFrame, dialect: Dialect
) -> dict[str, _MonthSource]:
    entries_by_month = defaultdict(list)
    for entry in collect_manifest_entries(manifest):
        entries_by_month[entry.date].append((entry.path, entry.has_header))
    csv_options = dialect.quoted_line_breaks, null_tokens(
        manifest.sparkSession, dialect
    )
    return {
        date: _MonthSource(entries, *csv_options)
        for date, entries in entries_by_month.items()
    }

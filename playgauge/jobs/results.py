"""Monthly job that builds any of the six result tables from a single load of the CSV shards."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from playgauge import schema
from playgauge.functions.csv_fields import Dialect
from playgauge.operators import audiences, demand, performance, profiles
from playgauge.plans.concurrency import run_concurrently
from playgauge.plans.joins import create_local_table
from playgauge.plans.scratch import ScratchDir
from playgauge.sources.loading import MonthReport, load_months, write_findings
from playgauge.sources.monthly import (
    export_monthly_files,
    read_monthly_csv,
    write_monthly_csv,
)


class ResultLayout(NamedTuple):
    """The schema and sort order of a result's files."""

    schema: str
    sort_by: tuple[str, ...]


def _build_statistics_layout(key_col: str, stat_cols: Sequence[str]) -> ResultLayout:
    stats_ddl = ", ".join(f"{name} double" for name in stat_cols)
    return ResultLayout(f"{key_col} string, {stats_ddl}, date string", (key_col,))


# Result layouts, keyed by output folder name.
RESULTS = {
    "perf": ResultLayout(schema.PERFORMANCE_SCHEMA, ("type_code", "pkgName")),
    "mau": ResultLayout(schema.MAU_SCHEMA, ("type_code", "pkgName")),
    "cover": ResultLayout(schema.COVERAGE_SCHEMA, ("type_code", "pkgName")),
    "gamedemand": _build_statistics_layout("pkgName", demand.GAME_DEMAND_COLUMNS),
    "demand_category": _build_statistics_layout(
        "type_code", demand.CATEGORY_DEMAND_COLUMNS
    ),
    "index": ResultLayout(
        schema.CATALOG_SCHEMA, ("type_code", "pkgName", "appHash", "type")
    ),
}


def run_results(
    input_folder: str,
    manifest: DataFrame,
    output_folder: str,
    results: Sequence[str] = tuple(RESULTS),
    months: Sequence[str] | None = None,
    dialect: Dialect = Dialect(),
) -> list[MonthReport]:
    """Load the given months (default: all) once and write each result to ``<output>/<result>/``.

    Only the loaded months of the requested results are overwritten. A rejected month keeps its
    previous output. The returned report and the dropped lines are also persisted.
    """
    requested = set(results)
    if unknown := sorted(requested - RESULTS.keys()):
        raise ValueError(f"unknown results {unknown}; choose from {list(RESULTS)}")
    spark = manifest.sparkSession
    with ScratchDir(spark, "results") as scratch:
        load_result = load_months(input_folder, manifest, months, scratch, dialect)
        tables = build_result_tables(load_result.records, requested, scratch)
        writes = [
            partial(write_result, tables[name], output_folder, name, load_result.months)
            for name in requested
        ]
        writes.append(
            partial(
                write_findings, load_result.report, load_result.dropped, output_folder
            )
        )
        run_concurrently(spark, writes)
    return load_result.report


def write_result(
    table: DataFrame, output_folder: str, name: str, months: Sequence[str]
) -> None:
    """Overwrite the given month partitions of one result."""
    write_monthly_csv(table, f"{output_folder}/{name}", RESULTS[name].sort_by, months)


def read_result(spark: SparkSession, output_folder: str, name: str) -> DataFrame:
    """Read all stored months of one result."""
    return read_monthly_csv(spark, f"{output_folder}/{name}", RESULTS[name].schema)


def export_result(
    spark: SparkSession, output_folder: str, name: str, target: str
) -> None:
    """Export a stored result to a new folder as one ``<date><name>.csv`` file per month."""
    df = read_result(spark, output_folder, name)
    export_monthly_files(df, target, f"{name}.csv", RESULTS[name].sort_by)


def get_result_shapes(
    spark: SparkSession,
    output_folder: str,
    results: Sequence[str],
    months: Sequence[str],
) -> DataFrame:
    """Return the row and column counts of the written files for each result and month."""
    tables = {name: read_result(spark, output_folder, name) for name in results}
    expected_df = create_local_table(
        spark,
        [
            (name, month, len(table.columns))
            for name, table in tables.items()
            for month in months
        ],
        "result string, date string, column_count bigint",
    )
    written_df = reduce(
        DataFrame.union,
        (
            table.select(lit(name).alias("result"), "date")
            for name, table in tables.items()
        ),
    )
    counts_df = (
        written_df.filter(col("date").isin(*months)).groupBy("result", "date").count()
    )
    return expected_df.join(counts_df, ["result", "date"], "left").select(
        "result", "date", coalesce("count", lit(0)).alias("row_count"), "column_count"
    )


def build_result_tables(
    usage: DataFrame, requested: set[str], scratch: ScratchDir
) -> dict[str, DataFrame]:
    """Build the requested result tables, materializing shared intermediates once."""

    def materialize_if_shared(df: DataFrame, *consumers: str) -> DataFrame:
        return scratch.save(df) if len(requested.intersection(consumers)) > 1 else df

    def build_games_and_rates() -> tuple[DataFrame, DataFrame]:
        games_df = usage
        if len(requested) > 1:
            extra_cols = ("type", "appHash") if "index" in requested else ()
            games_df = scratch.save(audiences.preaggregate_usage(usage, *extra_cols))
        return games_df, materialize_if_shared(
            performance.game_performance(games_df), "perf", "mau", "cover"
        )

    build_profiles = partial(
        materialize_if_shared,
        profiles.build_gamer_profiles(usage),
        "gamedemand",
        "demand_category",
    )
    (games_df, rates_df), profiles_df = run_concurrently(
        usage.sparkSession, [build_games_and_rates, build_profiles]
    )
    builders = {
        "perf": lambda: rates_df,
        "mau": lambda: performance.select_mau(rates_df),
        "cover": lambda: performance.select_coverage(rates_df),
        "gamedemand": lambda: demand.game_demand(games_df, profiles_df),
        "demand_category": lambda: demand.category_demand(games_df, profiles_df),
        "index": lambda: audiences.game_catalog(games_df),
    }
    return {name: builders[name]() for name in requested}

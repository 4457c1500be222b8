"""The command line: ``python -m playgauge COMMAND``.

The exit status is 1 if a month or shard was refused, after everything else has been done.
"""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Iterable, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession

from playgauge.functions.csv_fields import ALL_NULL_TOKENS, NULL_TOKENS, Dialect
from playgauge.jobs.backfill import read_progress, run_backfill
from playgauge.jobs.catalog_history import CatalogHistory
from playgauge.jobs.ingest import run_load
from playgauge.jobs.pieces import run_in_batches
from playgauge.jobs.publishing import publish_results
from playgauge.jobs.refresh import StoredTables
from playgauge.jobs.restatement import update_performance
from playgauge.jobs.results import (
    RESULTS,
    export_result,
    get_result_shapes,
    run_results,
)
from playgauge.jobs.user_apps import UserAppTable
from playgauge.plans.scratch import passing_results
from playgauge.schema import LATE_USAGE_SCHEMA, USAGE_SCHEMA
from playgauge.session import build_session
from playgauge.sources.delivery import inspect_shards
from playgauge.sources.loading import MonthReport, get_accepted_months
from playgauge.sources.manifest import (
    collect_manifest_entries,
    build_month_manifest,
    read_manifest,
)
from playgauge.sources.monthly import write_monthly_table
from playgauge.sources.tables import read_late_usage, read_usage
from playgauge.streaming.catalog import LiveCatalog
from playgauge.streaming.counters import LateArrivals, LivePerformance
from playgauge.streaming.features import LiveUserFeatures
from playgauge.streaming.ingest import ShardIngest

Query = Callable[[SparkSession, str], DataFrame]
_QUERY_PACKAGES = ("jobs", "sources", "operators", "graphs", "models", "streaming")
_STREAMS = {
    "performance": (LivePerformance, USAGE_SCHEMA),
    "user_features": (LiveUserFeatures, USAGE_SCHEMA),
    "catalog": (LiveCatalog, USAGE_SCHEMA),
    "late_arrivals": (LateArrivals, LATE_USAGE_SCHEMA),
}
_OPTIONS = {
    "--input": {"required": True, "help": "the folder to read files from"},
    "--manifest": {"required": True, "help": "a Parquet table or a .csv file"},
    "--data": {"required": True, "help": "the data folder"},
    "--output": {"required": True, "help": "the folder to write to"},
    "--months": {"nargs": "+", "metavar": "DATE", "help": "default: all listed months"},
    "--every": {
        "help": 'keep watching at this interval, such as "5 minutes"; default: catch up'
    },
    "--quoted-line-breaks": {
        "action": "store_true",
        "help": "let quoted fields span lines",
    },
    "--all-null-tokens": {
        "action": "store_true",
        "help": "take n/a, #N/A and the like as missing",
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in the given session or a new one."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    return arguments.run(spark or build_session(), arguments)


def find_queries() -> dict[str, Query]:
    """The public functions of the ``queries`` modules, by name."""
    modules = (
        import_module(f"playgauge.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _manifest(spark: SparkSession, arguments: Namespace) -> int:
    """Enter one month in a Parquet manifest, from text files with one shard name per line."""
    headered, headerless = (
        (
            list(filter(None, path.read_text(encoding="utf-8").splitlines()))
            if path
            else []
        )
        for path in (arguments.headered, arguments.headerless)
    )
    entries = build_month_manifest(spark, arguments.date, headered, headerless)
    write_monthly_table(entries, arguments.manifest, [arguments.date])
    return 0


def _check(spark: SparkSession, arguments: Namespace) -> int:
    """Check each listed shard by its first line, without reading the rest."""
    entries = collect_manifest_entries(
        read_manifest(spark, arguments.manifest), arguments.months
    )
    shards = inspect_shards(spark, arguments.input, entries, _dialect(arguments))
    _print_rows((shard.entry.date, shard.entry.path, shard.status) for shard in shards)
    return int(any(shard.refused for shard in shards))


def _results(spark: SparkSession, arguments: Namespace) -> int:
    """Load the shards once and write the monthly result files."""
    manifest = read_manifest(spark, arguments.manifest)
    output = arguments.output
    names = arguments.results
    dialect = _dialect(arguments)
    report = run_results(
        arguments.input, manifest, output, names, arguments.months, dialect
    )
    _print_rows(
        sorted(
            get_result_shapes(
                spark, output, names, get_accepted_months(report)
            ).collect()
        )
    )
    return _get_exit_code(report)


def _publish(spark: SparkSession, arguments: Namespace) -> int:
    """Load the shards and write each month's six results as single, named CSV files."""
    places = _get_job_arguments(spark, arguments)
    dialect = _dialect(arguments)
    return _get_exit_code(publish_results(*places, arguments.months, dialect))


def _export(spark: SparkSession, arguments: Namespace) -> int:
    """Copy a written result to one self-contained CSV file per month."""
    export_result(spark, arguments.input, arguments.result, arguments.output)
    return 0


def _load(spark: SparkSession, arguments: Namespace) -> int:
    """Load the shards into a usage table that the queries can read."""
    return _get_exit_code(
        run_load(
            *_get_job_arguments(spark, arguments), arguments.months, _dialect(arguments)
        )
    )


def _refresh(spark: SparkSession, arguments: Namespace) -> int:
    """Reload or withdraw the months whose entries changed, in the records and derived tables."""
    shards, manifest, output = _get_job_arguments(spark, arguments)
    actions = StoredTables(spark, output).refresh(shards, manifest, _dialect(arguments))
    _print_rows(sorted(actions.items()))
    listed = {entry.date for entry in collect_manifest_entries(manifest)}
    return int(any(actions[date] in ("refused", "withdrawn") for date in listed))


def _pieces(spark: SparkSession, arguments: Namespace) -> int:
    """Compute game performance from each list of shards separately, then merge."""
    places = _get_job_arguments(spark, arguments)
    dialect = _dialect(arguments)
    return _get_exit_code(run_in_batches(*places, arguments.months, dialect=dialect))


def _backfill(spark: SparkSession, arguments: Namespace) -> int:
    """Write game performance for all months that earlier runs have not settled."""
    manifest = read_manifest(spark, arguments.manifest)
    output = arguments.output
    steps = arguments.months_per_step, arguments.stop_after
    settled = run_backfill(
        arguments.input, manifest, output, *steps, dialect=_dialect(arguments)
    )
    progress = sorted(
        row for row in read_progress(spark, output).collect() if row.date in settled
    )
    _print_rows(progress)
    return _get_exit_code(progress)


def _watch(spark: SparkSession, arguments: Namespace) -> int:
    """Append the records of newly landed shards to a usage table, exactly once."""
    manifest = read_manifest(spark, arguments.manifest)
    job = ShardIngest(
        spark, arguments.output, arguments.input, manifest, _dialect(arguments)
    )
    job.start(job.arrivals(), arguments.every).awaitTermination()
    _print_rows(
        (row.file, "unlisted") for row in job.unlisted_files().toLocalIterator()
    )
    return 0


def _stream(spark: SparkSession, arguments: Namespace) -> int:
    """Keep a result current while Parquet files of records land in a folder."""
    job_class, schema = _STREAMS[arguments.name]
    stream = spark.readStream.schema(schema).parquet(arguments.input)
    job_class(spark, arguments.output).start(stream, arguments.every).awaitTermination()
    return 0


def _update(spark: SparkSession, arguments: Namespace) -> int:
    """Bring a stored table up to date with the loaded months and late records of a data folder."""
    usage = read_usage(spark, arguments.data)
    output = arguments.output
    if arguments.table == "catalog_history":
        CatalogHistory(spark, output).update(usage)
    elif arguments.table == "user_apps":
        UserAppTable(spark, output).update(
            usage, read_late_usage(spark, arguments.data)
        )
    else:
        update_performance(usage, read_late_usage(spark, arguments.data), output)
    return 0


def _query(spark: SparkSession, arguments: Namespace) -> int:
    """Run a named query on the tables of a data folder."""
    with passing_results(spark):
        result = find_queries()[arguments.name](spark, arguments.data)
        if arguments.output:
            result.write.parquet(arguments.output)
        else:
            result.show(truncate=40)
    return 0


def _get_job_arguments(
    spark: SparkSession, arguments: Namespace
) -> tuple[str, DataFrame, str]:
    return arguments.input, read_manifest(spark, arguments.manifest), arguments.output


def _dialect(arguments: Namespace) -> Dialect:
    tokens = ALL_NULL_TOKENS if arguments.all_null_tokens else NULL_TOKENS
    return Dialect(arguments.quoted_line_breaks, tokens)


def _print_rows(rows: Iterable[Sequence]) -> None:
    for row in rows:
        print(*("" if value is None else value for value in row), sep="\t")


def _get_exit_code(months: Sequence[MonthReport | Row]) -> int:
    return int(any(month.status == "refused" for month in months))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="playgauge", description="Market analytics for mobile games."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable[[SparkSession, Namespace], int], *options: str
    ) -> ArgumentParser:
        command = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        command.set_defaults(run=run)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        return command

    command = add(_manifest, "--manifest")
    command.add_argument("--date", required=True, help="the label of the month")
    command.add_argument("--headered", type=Path, metavar="FILE")
    command.add_argument("--headerless", type=Path, metavar="FILE")

    delivery = ("--input", "--manifest", "--quoted-line-breaks", "--all-null-tokens")
    shard_job = (*delivery, "--output")
    add(_check, *delivery, "--months")
    command = add(_results, *shard_job, "--months")
    command.add_argument(
        "--results", nargs="+", choices=list(RESULTS), default=list(RESULTS)
    )
    add(_publish, *shard_job, "--months")
    add(_export, "--input", "--output").add_argument("result", choices=list(RESULTS))
    add(_load, *shard_job, "--months")
    add(_refresh, *shard_job)
    add(_pieces, *shard_job, "--months")
    command = add(_backfill, *shard_job)
    command.add_argument("--stop-after", type=int, metavar="MONTHS")
    command.add_argument("--months-per-step", type=int, default=1, metavar="MONTHS")
    add(_watch, *shard_job, "--every")

    add(_stream, "--input", "--output", "--every").add_argument(
        "name", choices=list(_STREAMS)
    )
    command = add(_update, "--data", "--output")
    command.add_argument(
        "table", choices=["performance", "user_apps", "catalog_history"]
    )

    queries = find_queries()
    command = add(_query, "--data")
    command.add_argument("name", choices=list(queries), metavar="NAME")
    command.add_argument(
        "--output", help="a new Parquet folder; default: show the first rows"
    )
    command.epilog = "\n".join(
        f"{name:30}{query.__doc__}" for name, query in queries.items()
    )
    return parser

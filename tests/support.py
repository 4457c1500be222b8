"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from playgauge import schema
from playgauge.definitions import load_sql_definition
from playgauge.files import FileSystem
from playgauge.plans.joins import create_local_table

HEADER = ",".join(schema.FIELD_NAMES)
TABLE_SCHEMAS = {
    "app_usage": schema.USAGE_SCHEMA,
    "late_usage": schema.LATE_USAGE_SCHEMA,
    "shard_lines": schema.SHARD_LINES_SCHEMA,
    "shard_manifest": schema.MANIFEST_SCHEMA,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"VARCHAR": "string", "VARCHAR[]": "array<string>"}


def make_record(
    date,
    tdid,
    package,
    active=True,
    code="T201",
    app_hash=...,
    uses="1",
    label="Puzzle",
):
    """Build a usage record without ``seq``. The hash is derived from the package by default."""
    app_hash = f"#{package}" if app_hash is ... else app_hash
    return (tdid, package, active, label, code, uses, app_hash, date)


def add_sequence_numbers(records: Iterable[tuple]) -> list[tuple]:
    """Prepend a 1-based ``seq`` to each record, in input order."""
    return [(seq, *fields) for seq, fields in enumerate(records, 1)]


def usage_table(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return create_local_table(spark, add_sequence_numbers(records), schema.USAGE_SCHEMA)


def write_data_folder(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write the four input tables as Parquet. Omitted tables are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        fields = [column.split() for column in ddl.split(",")]
        arrow_schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in fields]
        )
        rows = [
            dict(zip(arrow_schema.names, row, strict=True))
            for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def shard_line(tdid: str, active: str = "true", code: str = "T201") -> str:
    return f"{tdid},game,{active},Puzzle,{code},1,#game"


def write_shards(directory: Path, shards: Mapping[str, Sequence[str]]) -> str:
    """Write each shard's lines to a text file under ``directory``."""
    for name, lines in shards.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text("".join(f"{line}\n" for line in lines), "utf-8")
    return str(directory)


def file_states(directory: Path) -> dict[Path, int]:
    """Return the modification time of each file under ``directory``, which must not be empty."""
    mtimes = {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
    assert mtimes
    return mtimes


def fail_before_commit():
    """Return a patch that fails a job after a revision's files are written, before its commit marker."""
    return mock.patch.object(FileSystem, "touch", side_effect=InterruptedError)


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written, collected or counted in the block."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(target, *args, **kwargs):
            df = target if isinstance(target, DataFrame) else target._df
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(target, *args, **kwargs)

        return wrapper

    actions = {
        DataFrameWriter: ("save", "parquet"),
        df_class: ("collect", "count", "isEmpty"),
    }
    with ExitStack() as patches:
        for cls, names in actions.items():
            for name in names:
                patches.enter_context(
                    mock.patch.object(cls, name, with_plan_capture(getattr(cls, name)))
                )
        yield plans


def group_values_by_key(rows: Iterable[tuple]) -> dict[tuple, list]:
    """Group the values of the last column, using the preceding columns as the key."""
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return groups


def run_reference_sql(name: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run the named SQL definition in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(load_sql_definition(name))


def assert_matches_definition(result_df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the named SQL definition."""
    expected = run_reference_sql(name, data_dir)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(result_df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} differs from {expected_row}"
    assert len(actual) == len(expected)


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    """Sort rows by their non-float values first, so that rounding errors cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-11)
    return actual == expected

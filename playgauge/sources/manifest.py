"""Read and build the manifest, which lists each month's headered and headerless shards in order."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playgauge.plans.joins import create_local_table
from playgauge.schema import MANIFEST_SCHEMA


class ManifestEntry(NamedTuple):
    """A shard listed in the manifest. ``order`` is its zero-based index in the month's input."""

    date: str
    path: str
    has_header: bool
    order: int


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest from Parquet or, if the path ends in ``.csv``, from CSV with a header."""
    reader = spark.read.schema(MANIFEST_SCHEMA)
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, enforceSchema=False, mode="FAILFAST", escape='"'
        )
    return reader.parquet(path)


def build_month_manifest(
    spark: SparkSession,
    date: str | int,
    headered: Sequence[str],
    headerless: Sequence[str],
) -> DataFrame:
    """Build one month's manifest from its two lists of shard names. Either list may be empty."""
    rows = [
        (str(date), path, has_header, position)
        for has_header, paths in ((True, headered), (False, headerless))
        for position, path in enumerate(paths)
    ]
    return create_local_table(spark, rows, MANIFEST_SCHEMA)


def collect_manifest_entries(
    manifest: DataFrame, months: Sequence[str] | None = None
) -> list[ManifestEntry]:
    """Collect the entries for the given months, or all months, sorted by month and input order.

    Input order is headered shards first, then headerless, each sorted by position. Raises
    ``ValueError`` if a requested month has no shards.
    """
    if months is not None:
        manifest = manifest.filter(col("date").isin(*months))
    rows = sorted(
        manifest.collect(), key=lambda row: (row.date, not row.has_header, row.position)
    )
    if missing_months := set(months or ()) - {row.date for row in rows}:
        raise ValueError(
            f"the manifest lists no shards for {', '.join(sorted(missing_months))}"
        )
    return [
        ManifestEntry(date, row.path, row.has_header, order)
        for date, month_rows in groupby(rows, key=lambda row: row.date)
        for order, row in enumerate(month_rows)
    ]

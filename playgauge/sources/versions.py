"""Detect months that were loaded, reloaded or removed since a derived table was last updated."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json, xxhash64

from playgauge.plans.joins import create_local_table
from playgauge.plans.months import MonthIndex
from playgauge.sources.journal import Journal

_SCHEMA = "date string, input int, version string"
_FILE_IDENTITY_COLUMNS = ("file_path", "file_size", "file_modification_time")


class MonthChanges(NamedTuple):
    """A derived table's ``stale`` months, and the months ``covered`` by its last update."""

    stale: MonthIndex
    covered: MonthIndex


@contextmanager
def changes_since_last_update(path: str, *inputs: DataFrame) -> Iterator[MonthChanges]:
    """Yield the month changes that an incremental update of the table at ``path`` must process.

    Input versions are committed only if the ``with`` block succeeds, so retrying an interrupted
    update yields the same months.
    """
    spark = inputs[0].sparkSession
    journal = Journal(spark, f"{path}/_versions", _SCHEMA, by_month=False)
    previous_versions = set(map(tuple, journal.read_last().collect()))
    current_versions = {
        (date, input_index, version)
        for input_index, df in enumerate(inputs)
        for date, version in compute_month_versions(df).collect()
    }

    def to_month_index(versions: set[tuple]) -> MonthIndex:
        return MonthIndex(tuple(sorted({date for date, _, _ in versions})))

    yield MonthChanges(
        to_month_index(current_versions ^ previous_versions),
        to_month_index(previous_versions),
    )
    if current_versions != previous_versions:
        journal.append(
            create_local_table(spark, sorted(current_versions), _SCHEMA).coalesce(1)
        )


def compute_month_versions(df: DataFrame) -> DataFrame:
    """Compute a ``version`` fingerprint per ``date`` that changes when the month's rows change.

    Every load writes new files, so file-backed tables are fingerprinted from file metadata without
    reading any other column. Other DataFrames are fingerprinted by hashing their rows.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        hash_columns = [metadata[name] for name in _FILE_IDENTITY_COLUMNS]
    except AnalysisException:
        hash_columns = [to_json(struct("*"))]
    checksum = F.sum(xxhash64(*hash_columns).cast("decimal(28, 0)"))
    return df.groupBy("date").agg(checksum.cast("string").alias("version"))

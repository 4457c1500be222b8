"""Append-only Parquet tables stored as numbered revisions.

Plain Parquet has no transactions, so overwriting a table in place loses data if the job fails
midway. Instead, each write attempt goes to a new directory that becomes visible only once its
commit marker exists. A failed write is therefore invisible to readers and safe to retry, and no
file is ever modified or deleted.

A journal that grows with every streaming micro-batch can be compacted. Compaction is tiered, so
both the number of segments a reader opens and the number of times a row is rewritten are
logarithmic in the number of revisions.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from playgauge.files import FileSystem, escape_glob, partition_dir_name
from playgauge.plans.joins import create_local_table
from playgauge.sources.monthly import restore_date_column

_COMPACTION_FAN_IN = 4


class _Segment(NamedTuple):
    """A committed directory holding one revision or, after compaction, a consecutive range."""

    first: int
    last: int
    attempt: str

    @classmethod
    def of(cls, marker: str) -> _Segment:
        *revisions, attempt = marker.split("-")
        return cls(int(revisions[0]), int(revisions[-1]), attempt)

    @property
    def span(self) -> int:
        return self.last - self.first + 1


class Journal:
    """A log of revisions in one directory, optionally partitioned by date. Single writer only."""

    def __init__(
        self, spark: SparkSession, base_dir: str, schema: str, by_month: bool = True
    ) -> None:
        self._spark = spark
        self._folder = base_dir
        self._markers = f"{base_dir}/_committed"
        self._schema = f"{schema}, revision bigint, attempt string"
        self._partitions = ["date"] if by_month else []
        self._storage = FileSystem(spark, base_dir)

    def revisions(self) -> dict[int, str]:
        """Return the paths of the active segments, keyed by their last revision, ascending."""
        return {segment.last: self._path(segment) for segment in self._current_runs()}

    def append(self, df: DataFrame, months: Sequence[str] = ()) -> int:
        """Commit ``df`` as the next revision and return the revision number.

        For ``read_latest_months``, it also overwrites the given ``months`` in which it has no rows.
        """
        revision = max(self.revisions(), default=-1) + 1
        self._write(df, revision, revision, months)
        return revision

    def commit(self, df: DataFrame, revision: int) -> None:
        """Commit ``df`` as the given revision, unless that revision is already committed."""
        if any(segment.last == revision for segment in self._runs()):
            # A replayed micro-batch must still be consumed, or its state is not saved.
            df.write.format("noop").mode("append").save()
        else:
            self._write(df, revision, revision)

    def compact(self, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Combine segments of equal span using ``merge``, once enough have accumulated."""
        while True:
            segments = self._current_runs()[-_COMPACTION_FAN_IN:]
            if (
                len(segments) < _COMPACTION_FAN_IN
                or segments[0].span > segments[-1].span
            ):
                return
            merged = merge(self._read(list(map(self._path, segments))))
            self._write(merged.drop("revision"), segments[0].first, segments[-1].last)

    def read(self) -> DataFrame:
        """Read the rows of all revisions, with the revision number in ``revision``."""
        return self._read(list(self.revisions().values()))

    def read_revision(self, revision: int) -> DataFrame:
        """Read a single revision as it was originally committed."""
        (segment,) = (
            segment
            for segment in self._runs()
            if segment.first == segment.last == revision
        )
        return self._read([self._path(segment)]).drop("revision")

    def read_last(self) -> DataFrame:
        """Read the latest revision, for tables where each revision is a full snapshot."""
        return self._read(list(self.revisions().values())[-1:]).drop("revision")

    def read_latest_months(self) -> DataFrame:
        """Read each month's latest revision, for tables where revisions overwrite whole months."""
        latest_paths = {
            partition: f"{segment_dir}/{partition}"
            for segment_dir in self.revisions().values()
            for partition in self._storage.names(segment_dir)
        }
        return self._read(list(latest_paths.values())).drop("revision")

    def _runs(self) -> list[_Segment]:
        return list(map(_Segment.of, self._storage.names(self._markers)))

    def _current_runs(self) -> list[_Segment]:
        """Return the segments not superseded by compaction, in revision order."""
        active = []
        for segment in sorted(
            self._runs(), key=lambda segment: (segment.first, -segment.last)
        ):
            if not active or segment.first > active[-1].last:
                active.append(segment)
        return active

    def _path(self, segment: _Segment) -> str:
        return f"{self._folder}/revision={segment.last}/attempt={segment.attempt}"

    def _write(
        self, df: DataFrame, first: int, last: int, months: Sequence[str] = ()
    ) -> None:
        segment = _Segment(first, last, uuid.uuid4().hex)
        df.write.parquet(self._path(segment), partitionBy=self._partitions)
        for month in months:
            self._storage.make_folder(
                f"{self._path(segment)}/{partition_dir_name('date', month)}"
            )
        self._storage.touch(f"{self._markers}/{'-'.join(map(str, segment))}")

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_local_table(self._spark, [], self._schema).drop("attempt")
        reader = self._spark.read.schema(self._schema).option("basePath", self._folder)
        df = reader.parquet(*map(escape_glob, paths))
        if self._partitions:
            df = restore_date_column(df, self._schema)
        return df.drop("attempt")

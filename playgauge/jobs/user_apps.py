"""A persisted table with one row per month, user and package, with upserts for late-arriving records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when

from playgauge.functions.usage import all_not_null
from playgauge.plans.gathering import reduce_by_user
from playgauge.plans.grouping import aggregate_by
from playgauge.plans.months import MonthIndex
from playgauge.sources.journal import Journal
from playgauge.sources.versions import changes_since_last_update

_KEY = ["date", "tdid", "pkgName"]
_FIRST_RECORD_COLUMNS = ["seq", "type_code", "appHash"]
_SCHEMA = (
    "date string, tdid string, pkgName string, seq bigint, type_code string, appHash string, "
    "is_active boolean, merge_state string"
)


class UserAppTable:
    """The user-app table stored at a given path.

    Each row holds the type code and app hash of the first record for its key, and the maximum
    ``is_active`` across that key's records. ``merge_state`` indicates whether late records
    ``inserted`` the row, ``updated`` its flag, or left it ``unchanged``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = path
        self._journal = Journal(spark, path, _SCHEMA)

    def update(self, usage_df: DataFrame, late_df: DataFrame) -> None:
        """Refresh the table to match a full rebuild from ``usage_df`` and all late records so far.

        Only months whose usage or late records have changed since the last update are recomputed.
        """
        with changes_since_last_update(self._folder, usage_df, late_df) as changes:
            if stale_months := changes.stale:
                self.build(
                    usage_df.filter(stale_months.contains()), stale_months.labels
                )
                self.merge(late_df.filter(stale_months.contains()))

    def build(self, usage_df: DataFrame, months: Sequence[str] = ()) -> None:
        """Overwrite the months present in ``usage_df``, and clear any others listed in ``months``."""
        deduplicated_df = _deduplicate_by_key(usage_df).withColumn(
            "merge_state", lit("unchanged")
        )
        self._journal.append(_cluster_by_user(deduplicated_df), months)

    def merge(self, late_df: DataFrame) -> None:
        """Upsert late records, rewriting only the affected months.

        The merge is atomic and idempotent.
        """
        existing_df = self._journal.read_latest_months().filter(
            MonthIndex.of(late_df).contains()
        )
        aligned_df = _align_old_and_new(existing_df, _deduplicate_by_key(late_df))

        merge_state = coalesce("old.merge_state", lit("inserted"))
        is_late_only = merge_state == "inserted"
        # Late records are ordered after all usage records, so their seq is only comparable
        # with that of other late records.
        new_is_first = is_late_only & (col("new.seq") == least("old.seq", "new.seq"))
        is_active = greatest("old.is_active", "new.is_active")
        is_updated = ~is_late_only & ~is_active.eqNullSafe(col("old.is_active"))
        first_record_cols = (
            when(new_is_first, col(f"new.{name}"))
            .otherwise(col(f"old.{name}"))
            .alias(name)
            for name in _FIRST_RECORD_COLUMNS
        )
        merged_df = aligned_df.select(
            *_KEY,
            *first_record_cols,
            is_active.alias("is_active"),
            when(is_updated, "updated").otherwise(merge_state).alias("merge_state"),
        )
        self._journal.append(_cluster_by_user(merged_df))

    def read(self) -> DataFrame:
        """Return the table as of the last completed build or merge."""
        return self._journal.read_latest_months().drop("seq")


def _deduplicate_by_key(df: DataFrame) -> DataFrame:
    return _aggregate_by_key(
        df.filter(all_not_null(*_KEY)),
        F.min(struct(*_FIRST_RECORD_COLUMNS)).alias("first"),
        F.max("is_active").alias("is_active"),
    ).select(*_KEY, "first.*", "is_active")


def _align_old_and_new(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per key in either input, with nullable ``old`` and ``new`` row structs."""
    is_old = all_not_null("merge_state")
    row_struct = struct(*_FIRST_RECORD_COLUMNS, "is_active", "merge_state")
    return _aggregate_by_key(
        old_df.unionByName(new_df, allowMissingColumns=True),
        F.max(when(is_old, row_struct)).alias("old"),
        F.max(when(~is_old, row_struct)).alias("new"),
    )


def _aggregate_by_key(df: DataFrame, *aggregates: Column) -> DataFrame:
    return reduce_by_user(df, lambda part_df: aggregate_by(part_df, _KEY, *aggregates))


def _cluster_by_user(df: DataFrame) -> DataFrame:
    """Sort partitions by month and user so the user ID compresses well in files and the next shuffle."""
    return df.sortWithinPartitions("date", "tdid")

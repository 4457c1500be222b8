"""Persisted history of the periods in which each package was listed under each game category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, row_number, when

from playgauge.functions.usage import all_not_null
from playgauge.operators.audiences import get_listing_labels
from playgauge.plans.months import MonthIndex
from playgauge.sources.journal import Journal
from playgauge.sources.versions import changes_since_last_update

_CATALOG_KEY = ["pkgName", "type_code"]
_SCHEMA = (
    "pkgName string, type_code string, first_date string, last_date string, month_num bigint, "
    "is_current boolean, type string"
)


class CatalogHistory:
    """History table with one row per package, category code and interval of consecutive months.

    ``is_current`` flags the intervals that include the latest month, and ``type`` is the category
    label in the interval's last month.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._journal = Journal(spark, folder, _SCHEMA, by_month=False)

    def update(self, usage: DataFrame) -> None:
        """Update the history to match a full rebuild from ``usage``.

        Months later than all known months are merged incrementally, without reading the others.
        A late, reloaded or removed earlier month can affect any interval and forces a full rebuild.
        """
        with changes_since_last_update(self._folder, usage) as changes:
            pending = changes.stale.labels
            if not pending:
                return
            high_watermark = max(
                [*changes.covered.labels, self._last_listed_month() or ""]
            )
            if not changes.covered or pending[0] <= high_watermark:
                all_months = MonthIndex.of(usage).labels
                self.build(usage, MonthIndex(all_months[:-1]))
                pending = all_months[-1:]
            for date in pending:
                self.merge_month(usage, date)

    def build(self, usage: DataFrame, months: MonthIndex) -> None:
        """Rebuild the history from the given months."""
        listing_window = Window.partitionBy(*_CATALOG_KEY).orderBy("date")
        intervals_df = (
            get_listing_labels(usage.filter(months.contains()))
            .withColumn("run", months.position() - row_number().over(listing_window))
            .groupBy(*_CATALOG_KEY, "run")
            .agg(
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
                count("*").alias("month_num"),
                (F.max(months.position()) == months.last).alias("is_current"),
                max_by("type", "date").alias("type"),
            )
        )
        self._journal.append(intervals_df.drop("run"))

    def merge_month(self, usage: DataFrame, date: str) -> bool:
        """Extend, close and open intervals for the next month, reading only that month's records.

        Returns False without writing if the history already extends to that month or beyond.
        """
        history_df = self.read()
        high_watermark = self._last_listed_month()
        if high_watermark is not None and date <= high_watermark:
            return False
        listings_df = get_listing_labels(usage.filter(col("date") == date))
        is_listed = all_not_null("date")
        merged_df = (
            history_df.filter("is_current")
            .join(listings_df.withColumnRenamed("type", "label"), _CATALOG_KEY, "full")
            .select(
                *_CATALOG_KEY,
                coalesce("first_date", "date").alias("first_date"),
                coalesce("date", "last_date").alias("last_date"),
                (coalesce("month_num", lit(0)) + is_listed.cast("long")).alias(
                    "month_num"
                ),
                is_listed.alias("is_current"),
                when(is_listed, col("label")).otherwise(col("type")).alias("type"),
            )
        )
        self._journal.append(
            history_df.filter(~col("is_current")).unionByName(merged_df)
        )
        return True

    def read(self) -> DataFrame:
        """Return the history as of the last completed build or merge."""
        return self._journal.read_last()

    def _last_listed_month(self) -> str | None:
        return self.read().select(F.max("last_date")).first()[0]

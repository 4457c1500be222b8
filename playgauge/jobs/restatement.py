"""Restatement of the stored performance table for late-arriving records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from playgauge.files import FileSystem
from playgauge.functions.usage import all_not_null
from playgauge.operators.audiences import game_rows
from playgauge.operators.performance import game_performance, with_month_totals
from playgauge.plans.months import MonthIndex
from playgauge.schema import FIELD_NAMES, LISTING_KEYS, PERFORMANCE_SCHEMA, USER_KEYS
from playgauge.sources.monthly import read_monthly_table, write_monthly_table
from playgauge.sources.versions import changes_since_last_update


def update_performance(usage: DataFrame, late: DataFrame, folder: str) -> DataFrame:
    """Update the table to match a full rebuild and return it.

    ``late`` must contain all late records received so far. Only months whose loaded or late records
    have changed since the last update are recomputed and overwritten.
    """
    spark = usage.sparkSession
    FileSystem(spark, folder).make_folder(folder)
    with changes_since_last_update(folder, usage, late) as changes:
        restated_months = restate_performance(
            usage, late.filter(changes.stale.contains()), folder
        )
        remaining_months = [
            month for month in changes.stale.labels if month not in restated_months
        ]
        store_performance(
            usage.filter(col("date").isin(remaining_months)), folder, remaining_months
        )
    return read_performance(spark, folder)


def store_performance(
    usage: DataFrame, folder: str, months: Sequence[str] = ()
) -> None:
    """Write game performance partitioned by date, clearing any of ``months`` that have no rows."""
    performance_df = game_performance(usage).withColumn("restated", lit(False))
    write_monthly_table(performance_df, folder, months)


def restate_performance(
    usage: DataFrame, late: DataFrame, folder: str
) -> tuple[str, ...]:
    """Recompute and overwrite the months that have late records, and return those months.

    ``late`` must contain all late records received so far. The whole month is recomputed because
    one new user changes every rate in it. Other months are neither read nor written. The stored
    table is not an input, so the operation is idempotent and an interrupted run can be retried.
    """
    months = MonthIndex.of(late)
    restated_df = game_performance(_union_late_records(usage, late, months))
    write_monthly_table(
        restated_df.withColumn("restated", lit(True)), folder, months.labels
    )
    return months.labels


def restatement_impact(usage: DataFrame, late: DataFrame) -> DataFrame:
    """Return the listings that would gain users in a restatement, with their rate changes.

    A listing can gain users while its rate falls, if the panel grows faster. A missing rate is
    treated as 0.
    """
    records = _union_late_records(usage, late, MonthIndex.of(late)).filter(
        all_not_null("tdid")
    )

    def count_before_and_after(metric: str, late_only_col: str) -> list[Column]:
        count_before = count_if(~col(late_only_col)).alias(f"{metric}_before")
        return [count_before, count(late_only_col).alias(f"{metric}_after")]

    def compute_rate_change(metric: str) -> Column:
        rate_before = coalesce(try_divide(f"{metric}_before", "user_before"), lit(0.0))
        return col(f"{metric}_after") / col("user_after") - rate_before

    all_late = bool_and("is_late").alias("seen_late")
    all_active_late = bool_and(when(col("is_active"), col("is_late"))).alias(
        "played_late"
    )
    users_df = records.groupBy(*USER_KEYS).agg(all_late)
    panel_df = users_df.groupBy("date").agg(
        *count_before_and_after("user", "seen_late")
    )
    impacted_df = (
        game_rows(records, "pkgName")
        .groupBy(*LISTING_KEYS, "tdid")
        .agg(all_late, all_active_late)
        .groupBy(*LISTING_KEYS)
        .agg(
            *count_before_and_after("active", "played_late"),
            *count_before_and_after("cover", "seen_late"),
        )
        .filter("active_after > active_before OR cover_after > cover_before")
    )
    return with_month_totals(impacted_df, panel_df).select(
        *impacted_df.columns,
        compute_rate_change("active").alias("mau_change"),
        compute_rate_change("cover").alias("coverage_change"),
    )


def read_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored performance table. ``restated`` flags months that include late records."""
    return read_monthly_table(spark, folder, f"{PERFORMANCE_SCHEMA}, restated boolean")


def _union_late_records(
    usage: DataFrame, late: DataFrame, months: MonthIndex
) -> DataFrame:
    """Union the given months' loaded records with the late records, adding an ``is_late`` flag."""
    columns = [*FIELD_NAMES, "date"]
    loaded_df = usage.filter(months.contains()).select(
        *columns, lit(False).alias("is_late")
    )
    return loaded_df.unionByName(late.select(*columns, lit(True).alias("is_late")))

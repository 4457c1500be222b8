"""Data quality checks on usage records that help diagnose unexpected counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    size,
    sort_array,
    when,
)

from playgauge.functions.statistics import max_by_with_tiebreak
from playgauge.functions.usage import is_game, all_not_null
from playgauge.plans.gathering import reduce_by_user
from playgauge.plans.joins import skew_safe_join
from playgauge.plans.scratch import materialize
from playgauge.schema import FIELD_NAMES, GAME_KEYS, USER_KEYS

_NULL_COUNTS = {
    "null_tdid": "tdid",
    "null_pkg": "pkgName",
    "null_active": "is_active",
    "null_code": "type_code",
    "null_hash": "appHash",
}


def usage_quality_report(usage: DataFrame) -> DataFrame:
    """Report nulls, duplicates, conflicting flags and the most frequent user ID per month."""
    monthly_totals = usage.groupBy("date").agg(
        count("*").alias("row_num"),
        count_if(is_game()).alias("game_rows"),
        *(
            count_if(~all_not_null(column)).alias(name)
            for name, column in _NULL_COUNTS.items()
        ),
    )
    user_metrics = reduce_by_user(
        usage.select("date", *FIELD_NAMES), _compute_user_quality_metrics
    )
    monthly_metrics = user_metrics.groupBy("date").agg(
        F.sum("repeats").alias("repeated_rows"),
        F.sum("conflicts").alias("flag_conflicts"),
        max_by_with_tiebreak("tdid", by="rows").alias("top_tdid"),
        F.max(when(all_not_null("tdid"), col("rows")).otherwise(0)).alias(
            "top_tdid_rows"
        ),
    )
    return monthly_totals.join(monthly_metrics, "date")


def app_identity_conflicts(usage: DataFrame) -> DataFrame:
    """Find game packages with multiple codes or hashes in a month, which causes double counting.

    Conflicts are detected first on catalog-sized data, so distinct users are counted only for the
    affected packages.
    """
    conflicts = materialize(
        usage.filter(all_not_null("pkgName"))
        .select(*GAME_KEYS, "type_code", "appHash")
        .distinct()
        .groupBy(*GAME_KEYS)
        .agg(
            sort_array(collect_set("type_code")).alias("codes"),
            count_distinct("appHash").alias("hash_num"),
            bool_or(is_game()).alias("has_game_code"),
            bool_or(~is_game()).alias("mixed"),
        )
        .filter(col("has_game_code") & ((size("codes") > 1) | (col("hash_num") > 1))),
        "conflicts",
    )
    user_counts = (
        skew_safe_join(
            usage.select(*GAME_KEYS, "type_code", "tdid"),
            conflicts,
            GAME_KEYS,
            "left_semi",
        )
        .groupingSets(
            [[*GAME_KEYS, "type_code"], list(GAME_KEYS)], *GAME_KEYS, "type_code"
        )
        .agg(count_distinct("tdid").alias("users"))
    )
    audience_stats = user_counts.groupBy(*GAME_KEYS).agg(
        F.max("users").alias("cover_num"),
        max_by_with_tiebreak("type_code", by="users").alias("main_code"),
    )
    return conflicts.join(audience_stats, list(GAME_KEYS)).select(
        *GAME_KEYS, "codes", "hash_num", "cover_num", "main_code", "mixed"
    )


def _compute_user_quality_metrics(records: DataFrame) -> DataFrame:
    return (
        records.groupBy(*records.columns)
        .count()
        .groupBy(*USER_KEYS, "pkgName")
        .agg(
            F.sum("count").alias("rows"),
            F.sum(col("count") - 1).alias("repeats"),
            (F.min("is_active") != F.max("is_active")).alias("conflict"),
        )
        .groupBy(*USER_KEYS)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("repeats").alias("repeats"),
            count_if(col("conflict") & all_not_null("tdid", "pkgName")).alias(
                "conflicts"
            ),
        )
    )

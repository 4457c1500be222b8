"""Displacement: how installing a game affects retention of the games a user already plays.

A *case* is a (month, user, game) combination where the user is in the panel that month and played
the game the month before. It is *retained* (``kept``) if the user still plays the game. Its
*controls* are the cases for the same month and game whose users have no installs in that month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    count,
    count_distinct,
    lit,
    try_divide,
)

from playgauge.functions.usage import all_not_null
from playgauge.operators.retention import (
    explode_holding_months,
    build_histories_with_presence,
)
from playgauge.plans.joins import skew_safe_join
from playgauge.plans.months import MonthIndex
from playgauge.plans.scratch import ScratchDir, materialize

_USER_MONTH = ["tdid", "month"]
_GAME_MONTH = ["pkgName", "month"]


def game_displacement(usage: DataFrame) -> DataFrame:
    """For each game, compare the retention rate of its installers' cases with their controls.

    A ``kept_ratio`` below 1 means that installers churn from their existing games more often than
    other players of those games; it is null if no control is retained. Cases without controls are
    excluded, and games that a user already has on entering the panel do not count as installs.

    Cases are aggregated per user and month before the join with installs. This avoids a
    many-to-many row explosion for ids with thousands of existing and newly installed games.
    """
    with ScratchDir(usage.sparkSession, "displacement") as scratch:
        events = scratch.save(_build_installs_and_cases(usage))
        installs = events.filter("is_install").select(*_USER_MONTH, "pkgName")
        exposures = _compute_exposures(events.filter(~col("is_install")), installs)
        retention = (
            skew_safe_join(installs, exposures, _USER_MONTH)
            .groupBy("pkgName")
            .agg(
                F.sum("cases").alias("case_num"),
                count_distinct("tdid").alias("user_num"),
                (F.sum("kept") / F.sum("cases")).alias("kept_share"),
                (F.sum("expected") / F.sum("cases")).alias("expected_share"),
            )
        )
        ratio = try_divide("kept_share", "expected_share")
        return materialize(retention.withColumn("kept_ratio", ratio), "displacement")


def _build_installs_and_cases(usage: DataFrame) -> DataFrame:
    """Return one row per install and per case, for users present in two consecutive months."""
    months = MonthIndex.of(usage)
    month = col("month")
    is_install = ~col("had")
    return (
        explode_holding_months(build_histories_with_presence(usage, months), months)
        .filter(array_contains("present", month - 1) & array_contains("present", month))
        .filter(is_install | array_contains("played", month - 1))
        .select(
            *_USER_MONTH,
            "pkgName",
            is_install.alias("is_install"),
            array_contains("played", month).cast("int").alias("kept"),
        )
    )


def _compute_exposures(cases: DataFrame, installs: DataFrame) -> DataFrame:
    """Count cases with controls, and actual and expected retained ones, per installer and month."""
    installers = (
        installs.select(*_USER_MONTH).distinct().withColumn("installs", lit(True))
    )
    flagged_cases = skew_safe_join(cases, installers, _USER_MONTH, "left")
    controls = (
        flagged_cases.filter(~all_not_null("installs"))
        .groupBy(*_GAME_MONTH)
        .agg(avg("kept").alias("expected"))
    )
    return (
        skew_safe_join(flagged_cases.filter("installs"), controls, _GAME_MONTH)
        .groupBy(*_USER_MONTH)
        .agg(
            count("*").alias("cases"),
            F.sum("kept").alias("kept"),
            F.sum("expected").alias("expected"),
        )
    )

"""User retention and churn, for the panel and for each game.

All operators build on histories: one row per user, or per user and game, with an array of the
months in which it appears. Array size is bounded by the number of months, so month-over-month logic
uses array expressions and needs neither a self-join nor a sort of a user's records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_min,
    array_union,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    exists,
    explode,
    flatten,
    inline,
    lag,
    lit,
    product,
    sequence,
    size,
    transform,
    try_divide,
    when,
)

from playgauge.functions.statistics import max_by_with_tiebreak
from playgauge.functions.usage import is_game, all_not_null
from playgauge.operators.audiences import game_rows
from playgauge.operators.performance import (
    PERFORMANCE_COLUMNS,
    count_users,
    get_listing_users,
    with_rates,
)
from playgauge.plans.joins import skew_safe_join
from playgauge.plans.months import MonthIndex, consecutive_runs

NO_CATEGORY = "none"


def build_panel_histories(usage: DataFrame, months: MonthIndex) -> DataFrame:
    """Collect the months in which each ``tdid``, including null, is ``present``."""
    return (
        usage.withColumn("month", months.position())
        .groupBy("tdid")
        .agg(months.set_of().alias("present"))
    )


def build_game_histories(usage: DataFrame, months: MonthIndex) -> DataFrame:
    """Collect installed (``held``) and active (``played``) months per non-null user and game."""
    return (
        game_rows(usage, "tdid", "pkgName")
        .withColumn("month", months.position())
        .groupBy("tdid", "pkgName")
        .agg(
            months.set_of().alias("held"),
            months.set_of(col("is_active")).alias("played"),
        )
    )


def explode_holding_months(histories: DataFrame, months: MonthIndex) -> DataFrame:
    """Explode histories to one row per ``month`` in which the game is or was just installed.

    ``has`` flags the current month and ``had`` the previous one. Month 0 is excluded.
    """
    month = col("month")
    held_or_next = array_union("held", transform("held", lambda m: m + 1))
    return (
        histories.withColumn("month", explode(held_or_next))
        .filter(month.between(1, months.last))
        .withColumn("has", array_contains("held", month))
        .withColumn("had", array_contains("held", month - 1))
    )


def panel_turnover(usage: DataFrame) -> DataFrame:
    """Count total, new, retained, returning and churned users per month."""
    months = MonthIndex.of(usage)
    pattern_counts = (
        build_panel_histories(usage, months)
        .groupBy("present")
        .agg(count("tdid").alias("users"))
    )
    month = col("month")
    is_present = array_contains("present", month)
    was_present = array_contains("present", month - 1)
    is_new = array_min("present") == month
    segment_conditions = {
        "user_num": is_present,
        "new_num": is_new,
        "retained_num": is_present & was_present,
        "returned_num": is_present & ~was_present & ~is_new,
        "lost_num": was_present & ~is_present,
    }
    return (
        pattern_counts.withColumn("month", explode(months.all()))
        .groupBy(months.label("month").alias("date"))
        .agg(
            *(
                F.sum(when(condition, col("users")).otherwise(0)).alias(name)
                for name, condition in segment_conditions.items()
            )
        )
    )


def balanced_panel_performance(usage: DataFrame) -> DataFrame:
    """Compute game performance among users present in every month, to avoid panel turnover bias."""
    months = MonthIndex.of(usage)
    balanced_users = build_panel_histories(usage, months).filter(
        all_not_null("tdid") & (size("present") == len(months))
    )
    panel_sizes = (
        balanced_users.agg(count("*").alias("user_num"))
        .withColumn("month", explode(months.all()))
        .select(months.label("month").alias("date"), "user_num")
    )
    user_counts = count_users(
        skew_safe_join(
            get_listing_users(usage), balanced_users.select("tdid"), ["tdid"]
        )
    )
    return with_rates(user_counts, panel_sizes).select(*PERFORMANCE_COLUMNS)


def rolling_game_reach(usage: DataFrame, window: int = 3) -> DataFrame:
    """Count each game's exact distinct users over a trailing window of ``window`` months."""
    months = MonthIndex.of(usage)

    def get_window_end_months(history_col: str) -> Column:
        end_months = transform(
            history_col, lambda month: sequence(month, month + window - 1)
        )
        return array_intersect(months.all(), flatten(end_months))

    date = months.label("month").alias("date")
    panel_sizes = (
        build_panel_histories(usage, months)
        .select("tdid", explode(get_window_end_months("present")).alias("month"))
        .groupBy(date)
        .agg(count("tdid").alias("user_num"))
    )
    played_in_window = exists(
        "played", lambda month: (col("month") - month).between(0, window - 1)
    )
    user_counts = (
        build_game_histories(usage, months)
        .withColumn("month", explode(get_window_end_months("held")))
        .withColumn("played", played_in_window)
        .groupBy(date, "pkgName")
        .agg(count("*").alias("cover_num"), count_if("played").alias("active_num"))
    )
    return with_rates(user_counts, panel_sizes).select(
        *user_counts.columns, "user_num", "coverage", col("mau").alias("active_rate")
    )


def game_user_flows(usage: DataFrame) -> DataFrame:
    """Break down each game's monthly change in users into installs, uninstalls and panel turnover."""
    months = MonthIndex.of(usage)
    is_installed = col("has")
    was_installed = col("had")
    month = col("month")
    is_present = array_contains("present", month)
    was_present = array_contains("present", month - 1)
    return (
        explode_holding_months(build_histories_with_presence(usage, months), months)
        .groupBy(months.label("month").alias("date"), "pkgName")
        .agg(
            count_if(is_installed & was_installed).alias("kept_num"),
            count_if(~was_installed & was_present).alias("installed_num"),
            count_if(~was_present).alias("joined_num"),
            count_if(~is_installed & is_present).alias("removed_num"),
            count_if(~is_present).alias("left_num"),
        )
    )


def game_retention_cohorts(usage: DataFrame) -> DataFrame:
    """Track each game's monthly cohorts of new users through the last month.

    The denominator of ``retention`` is the number of cohort users in the panel at that age.
    """
    months = MonthIndex.of(usage)

    def count_users_in_month(history_col: str) -> Column:
        return count_if(array_contains(history_col, col("month")))

    return (
        build_histories_with_presence(usage, months)
        .withColumn("cohort", array_min("held"))
        .withColumn("month", explode(sequence("cohort", lit(months.last))))
        .groupBy(
            "pkgName",
            months.label("cohort").alias("cohort_date"),
            (col("month") - col("cohort")).cast("long").alias("age"),
        )
        .agg(
            count("*").alias("cohort_num"),
            count_users_in_month("present").alias("present_num"),
            count_users_in_month("held").alias("cover_num"),
            count_users_in_month("played").alias("active_num"),
        )
        .withColumn("retention", try_divide("active_num", "present_num"))
    )


def play_streaks(usage: DataFrame) -> DataFrame:
    """Compute the distribution of streak lengths (consecutive active months) for each game."""
    months = MonthIndex.of(usage)
    streak_length = (col("last") - col("first") + 1).cast("long")
    streak_counts = (
        build_game_histories(usage.filter("is_active"), months)
        .select("pkgName", inline(consecutive_runs("played")))
        .groupBy("pkgName", streak_length.alias("month_num"))
        .agg(
            count("*").alias("streak_num"),
            count_if(col("last") == months.last).alias("open_num"),
        )
    )
    game_window = Window.partitionBy("pkgName")
    cumulative_streaks = F.sum("streak_num").over(
        game_window.orderBy(desc("month_num"))
    )
    return streak_counts.withColumn(
        "at_least_share", cumulative_streaks / F.sum("streak_num").over(game_window)
    )


def game_survival(usage: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of each game's installs by months since install.

    An install counts only if the user was in the panel without the game in the previous month. It
    is right-censored when the user leaves the panel or the data ends: it drops out of
    ``at_risk_num`` without counting as removed, so panel churn is not mistaken for uninstalls.
    """
    months = MonthIndex.of(usage)
    duration = col("last") - col("first") + 1
    is_uninstalled = array_contains("present", col("last") + 1)
    is_final_month = col("month_num") == duration
    life_table = (
        build_histories_with_presence(usage, months)
        .select("pkgName", "present", inline(consecutive_runs("held")))
        .filter(array_contains("present", col("first") - 1))
        .withColumn("month_num", explode(sequence(lit(1), duration.cast("long"))))
        .filter(~is_final_month | is_uninstalled)
        .groupBy("pkgName", "month_num")
        .agg(
            count("*").alias("at_risk_num"),
            count_if(is_final_month).alias("removed_num"),
        )
    )
    conditional_survival = 1 - col("removed_num") / col("at_risk_num")
    cumulative_window = Window.partitionBy("pkgName").orderBy("month_num")
    return life_table.withColumn(
        "survival", product(conditional_survival).over(cumulative_window)
    )


def category_transitions(usage: DataFrame) -> DataFrame:
    """Count month-to-month transitions between main game categories, including inactivity.

    A user's main category is the one in which they played the most games, or ``NO_CATEGORY`` if
    they played none.
    """
    months = MonthIndex.of(usage)
    is_active_game = col("is_active") & is_game() & all_not_null("pkgName")
    game_counts = (
        usage.filter(all_not_null("tdid"))
        .groupBy(
            "tdid",
            months.position().alias("month"),
            when(is_active_game, col("type_code")).otherwise(NO_CATEGORY).alias("code"),
        )
        .agg(count_distinct(when(is_active_game, col("pkgName"))).alias("games"))
    )
    # Each user has at most one row per month and category, so repartitioning by user is safe from
    # skew. The window below reuses this shuffle.
    main_categories = (
        game_counts.repartition("tdid")
        .groupBy("tdid", "month")
        .agg(max_by_with_tiebreak("code", by="games").alias("to_code"))
    )
    user_window = Window.partitionBy("tdid").orderBy("month")
    is_consecutive = lag("month").over(user_window) == col("month") - 1
    transitions = (
        main_categories.withColumn(
            "from_code", when(is_consecutive, lag("to_code").over(user_window))
        )
        .filter(all_not_null("from_code"))
        .groupBy(months.label("month").alias("date"), "from_code", "to_code")
        .agg(count("*").alias("user_num"))
    )
    origin_window = Window.partitionBy("date", "from_code")
    return transitions.withColumn(
        "from_share", col("user_num") / F.sum("user_num").over(origin_window)
    )


def build_histories_with_presence(usage: DataFrame, months: MonthIndex) -> DataFrame:
    """Join the output of ``build_game_histories`` with each user's ``present`` months."""
    return skew_safe_join(
        build_game_histories(usage, months),
        build_panel_histories(usage, months),
        ["tdid"],
    )

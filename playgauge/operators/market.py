"""Game market structure: rankings, concentration, trends, entry and exit.

Only records with a non-null user and package are counted. Categories can be heavily skewed, so
ranks and inequality metrics are computed from a histogram of audience sizes to avoid sorting games.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    when,
)

from playgauge.functions.usage import parse_usage_count
from playgauge.operators.audiences import compute_audience_sizes, game_rows
from playgauge.operators.performance import panel_size, with_rates
from playgauge.plans.histograms import histogram, quantile, wide_histogram
from playgauge.plans.joins import skew_safe_join
from playgauge.plans.months import MonthIndex
from playgauge.plans.ranking import top_n_per_group
from playgauge.schema import CATEGORY_KEYS, GAME_KEYS


def top_games_per_category(usage: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` games by active users for each month and category."""
    games = compute_audience_sizes(usage, *CATEGORY_KEYS).filter(col("active_num") > 0)
    order_by = [desc("active_num"), desc("cover_num"), "pkgName"]
    player_counts = (
        game_rows(usage.filter("is_active"), "tdid", "pkgName")
        .groupBy(*CATEGORY_KEYS)
        .agg(count_distinct("tdid").alias("players"))
    )
    return (
        top_n_per_group(games, CATEGORY_KEYS, order_by, places)
        .join(player_counts, list(CATEGORY_KEYS))
        .select(
            *CATEGORY_KEYS,
            "place",
            "pkgName",
            "active_num",
            "cover_num",
            (col("active_num") / col("cover_num")).alias("stickiness"),
            (col("active_num") / col("players")).alias("category_share"),
        )
    )


def category_concentration(usage: DataFrame) -> DataFrame:
    """Measure active-user concentration per category: Herfindahl index, top-4 share and Gini."""
    size_histogram = histogram(
        compute_audience_sizes(usage.filter("is_active"), *CATEGORY_KEYS),
        CATEGORY_KEYS,
        "active_num",
    )
    size = col("active_num").cast("double")
    game_count = col("weight")
    total = F.sum(size * game_count)
    top4_count = least(game_count, greatest(4 - col("above"), lit(0)))
    pairwise_diff_sum = F.sum(size * game_count * (col("below") - col("above")))
    return size_histogram.groupBy(*CATEGORY_KEYS).agg(
        F.sum(game_count).alias("active_games"),
        (F.sum(size * size * game_count) / (total * total)).alias("hhi"),
        (F.sum(size * top4_count) / total).alias("top4_share"),
        (pairwise_diff_sum / (F.sum(game_count) * total)).alias("gini"),
    )


def performance_trend(usage: DataFrame) -> DataFrame:
    """Compute month-over-month changes in each game's active rate, coverage and category rank.

    A game also has a row, with rates of 0, in the month after it was last seen.
    """
    months = MonthIndex.of(usage)
    sizes = compute_audience_sizes(usage, *CATEGORY_KEYS)
    ranks = histogram(sizes, CATEGORY_KEYS, "active_num").select(
        *CATEGORY_KEYS, "active_num", (col("above") + 1).alias("rank")
    )
    ranked = with_rates(
        skew_safe_join(sizes, ranks, [*CATEGORY_KEYS, "active_num"]), panel_size(usage)
    )

    def value_at_lag(lag: int, column: str) -> Column:
        return F.max(when(col("lag") == lag, col(column)))

    def rate_at_lag(lag: int, column: str) -> Column:
        return coalesce(value_at_lag(lag, column), lit(0.0))

    return (
        _explode_month_lags(ranked, months)
        .groupBy(*CATEGORY_KEYS, "pkgName")
        .agg(
            rate_at_lag(0, "mau").alias("mau"),
            rate_at_lag(0, "coverage").alias("coverage"),
            (rate_at_lag(0, "mau") - rate_at_lag(1, "mau")).alias("mau_change"),
            (rate_at_lag(0, "coverage") - rate_at_lag(1, "coverage")).alias(
                "coverage_change"
            ),
            value_at_lag(0, "rank").alias("mau_rank"),
            value_at_lag(1, "rank").alias("previous_rank"),
        )
    )


def category_entry_exit(usage: DataFrame) -> DataFrame:
    """Count entering, returning and exiting games per category, with entrants' install share."""
    months = MonthIndex.of(usage)
    month = months.position()
    listing_window = Window.partitionBy("pkgName", "type_code").orderBy("date")
    presence = compute_audience_sizes(usage, *CATEGORY_KEYS).withColumns(
        {
            "since_last": month - F.lag(month).over(listing_window),
            "until_next": lead(month).over(listing_window) - month,
        }
    )
    is_present = col("lag") == 0
    is_entrant = is_present & col("since_last").isNull()

    def sum_installs(condition: Column) -> Column:
        return F.sum(when(condition, col("cover_num")).otherwise(0))

    return (
        _explode_month_lags(presence, months)
        .groupBy(*CATEGORY_KEYS)
        .agg(
            count_if(is_present).alias("present_num"),
            count_if(is_entrant).alias("entered_num"),
            count_if(is_present & (col("since_last") > 1)).alias("returned_num"),
            count_if(~is_present & ~col("until_next").eqNullSafe(1)).alias(
                "exited_num"
            ),
            try_divide(sum_installs(is_entrant), sum_installs(is_present)).alias(
                "entrant_share"
            ),
        )
    )


def game_lifecycle(usage: DataFrame) -> DataFrame:
    """Find when each game appeared, peaked, fell to half its peak active rate and was last seen."""
    months = MonthIndex.of(usage)
    rates = with_rates(compute_audience_sizes(usage, "date"), panel_size(usage))
    games = rates.groupBy("pkgName").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").alias("month_num"),
        F.max("mau").alias("peak_mau"),
        map_from_entries(collect_list(struct(months.position(), "mau"))).alias(
            "series"
        ),
    )

    def mau_at(month: Column) -> Column:
        return coalesce(try_element_at("series", month), lit(0.0))

    peak_mau = col("peak_mau")
    peak_months = F.filter(
        months.all(), lambda month: (mau_at(month) == peak_mau) & (peak_mau > 0)
    )
    half_peak_months = F.filter(
        months.all(),
        lambda month: (month > col("peak")) & (mau_at(month) <= peak_mau / 2),
    )
    return (
        games.withColumn("peak", array_min(peak_months))
        .withColumn("peak_date", months.label("peak"))
        .withColumn("half_date", months.label(array_min(half_peak_months)))
        .drop("series", "peak")
    )


def game_usage_intensity(usage: DataFrame) -> DataFrame:
    """Compute monthly usage statistics per game from each active user's maximum valid count."""
    player_usage = (
        game_rows(usage.filter("is_active"), "tdid", "pkgName")
        .groupBy(*GAME_KEYS, "tdid")
        .agg(F.max(parse_usage_count()).alias("uses"))
    )
    totals = player_usage.groupBy(*GAME_KEYS).agg(
        count("*").alias("active_num"),
        count("uses").alias("counted_num"),
        F.sum("uses").alias("use_total"),
        avg("uses").alias("use_mean"),
    )
    usage_histogram = wide_histogram(player_usage, GAME_KEYS, "uses")
    medians = usage_histogram.groupBy(*GAME_KEYS).agg(
        quantile("uses", 0.5).alias("use_median")
    )
    return totals.join(medians, list(GAME_KEYS), "left")


def _explode_month_lags(df: DataFrame, months: MonthIndex) -> DataFrame:
    """Emit each row for its own month (``lag`` 0) and the next month (``lag`` 1).

    Output rows that fall in the first month or after the last month are dropped.
    """
    month = months.position() + col("lag")
    return (
        df.withColumn("lag", explode(lit([0, 1])))
        .filter(month.between(1, months.last))
        .withColumn("date", months.label(month))
    )

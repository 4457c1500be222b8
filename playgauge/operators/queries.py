"""Entry points that run the analytics operators on the usage table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playgauge.operators import (
    audiences,
    baskets,
    demand,
    displacement,
    estimates,
    market,
    overlap,
    performance,
    profiles,
    quality,
    retention,
)
from playgauge.plans.scratch import new_scratch_path
from playgauge.sources.monthly import read_monthly_table, write_monthly_table
from playgauge.sources.tables import read_usage


def game_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packages and hashes in each game category per month."""
    return audiences.game_catalog(read_usage(spark, data_dir))


def category_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users with at least one game in each category per month."""
    return audiences.category_audience(read_usage(spark, data_dir))


def game_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct (user, game, category) rows with their activity flag per month."""
    return audiences.game_activity(read_usage(spark, data_dir))


def game_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's users per month, with one row per category they have it under."""
    return audiences.game_audience(read_usage(spark, data_dir))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by month, user, package and hash, keeping the first record in input order."""
    return profiles.dedup_keep_first(read_usage(spark, data_dir))


def user_app_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's distinct apps and categories per month."""
    return profiles.user_app_profile(read_usage(spark, data_dir))


def user_game_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's distinct games and game categories per month."""
    return profiles.user_game_profile(read_usage(spark, data_dir))


def user_category_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's distinct games per month and category."""
    return profiles.user_category_games(read_usage(spark, data_dir))


def user_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of a user's games per month."""
    return profiles.user_category_share(read_usage(spark, data_dir))


def user_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six demand features per month for each user with at least one game."""
    return profiles.user_demand_features(read_usage(spark, data_dir))


def user_taste_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the category diversity of each user's games per month."""
    return profiles.user_taste_diversity(read_usage(spark, data_dir))


def row_order_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user profiles that depend on input row order per month."""
    return profiles.row_order_sensitivity(read_usage(spark, data_dir))


def panel_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per month."""
    return performance.panel_size(read_usage(spark, data_dir))


def game_mau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's monthly active users and their share of all users."""
    return performance.game_mau(read_usage(spark, data_dir))


def game_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's install base and its share of all users per month."""
    return performance.game_coverage(read_usage(spark, data_dir))


def game_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's active rate and coverage per month."""
    return performance.game_performance(read_usage(spark, data_dir))


def performance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active rate and coverage per game, per category and across all games."""
    return performance.performance_rollup(read_usage(spark, data_dir))


def category_profile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and variance of the six demand features over each game category's users."""
    return demand.category_profile_stats(read_usage(spark, data_dir))


def category_share_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and variance of each category's share of its users' games."""
    return demand.category_share_stats(read_usage(spark, data_dir))


def category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full demand table for game categories."""
    return demand.category_demand(read_usage(spark, data_dir))


def game_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and variance of the six demand features over each game's users."""
    return demand.game_demand(read_usage(spark, data_dir))


def game_demand_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute game demand, counting each user once per game."""
    return demand.game_demand_distinct_users(read_usage(spark, data_dir))


def active_user_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the demand features of each category's active and inactive users."""
    return demand.active_user_demand(read_usage(spark, data_dir))


def game_demand_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare installed game counts between each game's users and the rest of its category."""
    return demand.game_demand_gap(read_usage(spark, data_dir))


def demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles of the six demand features per game category."""
    return demand.demand_quantiles(read_usage(spark, data_dir))


def demand_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the six demand features per month."""
    return demand.demand_correlations(read_usage(spark, data_dir))


def usage_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls, duplicates, conflicting flags and the most frequent user ID per month."""
    return quality.usage_quality_report(read_usage(spark, data_dir))


def app_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find game packages with multiple codes or hashes in a month."""
    return quality.app_identity_conflicts(read_usage(spark, data_dir))


def top_games_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten games by active users for each category and month."""
    return market.top_games_per_category(read_usage(spark, data_dir))


def category_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each category's activity is across its games."""
    return market.category_concentration(read_usage(spark, data_dir))


def performance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in each game's rates and rank."""
    return market.performance_trend(read_usage(spark, data_dir))


def category_entry_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report game entries and exits for each category per month."""
    return market.category_entry_exit(read_usage(spark, data_dir))


def game_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each game first appeared, peaked, fell to half its peak and was last seen."""
    return market.game_lifecycle(read_usage(spark, data_dir))


def game_usage_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each game's usage intensity among its active users per month."""
    return market.game_usage_intensity(read_usage(spark, data_dir))


def panel_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churned users per month."""
    return retention.panel_turnover(read_usage(spark, data_dir))


def balanced_panel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute game performance among users present in every month."""
    return retention.balanced_panel_performance(read_usage(spark, data_dir))


def rolling_game_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each game's distinct users over a rolling three-month window."""
    return retention.rolling_game_reach(read_usage(spark, data_dir))


def game_user_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each game's installs and uninstalls separately from panel turnover."""
    return retention.game_user_flows(read_usage(spark, data_dir))


def game_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute install and activity retention for each game's monthly cohorts of new users."""
    return retention.game_retention_cohorts(read_usage(spark, data_dir))


def play_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of streak lengths (consecutive active months) for each game."""
    return retention.play_streaks(read_usage(spark, data_dir))


def game_displacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much installing each game displaces the games that users already play."""
    return displacement.game_displacement(read_usage(spark, data_dir))


def game_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival rate of each game's installs by months since install."""
    return retention.game_survival(read_usage(spark, data_dir))


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-to-month transitions between users' main game categories."""
    return retention.category_transitions(read_usage(spark, data_dir))


def game_co_install(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users shared by each pair of games per month."""
    return overlap.game_co_install(read_usage(spark, data_dir))


def similar_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's ten most similar games by audience overlap."""
    return overlap.similar_games(read_usage(spark, data_dir))


def game_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each game's player exclusivity within its category per month."""
    return overlap.game_loyalty(read_usage(spark, data_dir))


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each game category's users who also have each other category."""
    return overlap.category_overlap(read_usage(spark, data_dir))


def nongame_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each game audience's affinity for non-game categories relative to all users."""
    return overlap.nongame_affinity(read_usage(spark, data_dir))


def frequent_game_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four co-installed games."""
    return baskets.frequent_game_bundles(read_usage(spark, data_dir))


def reach_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten games per month to maximize their combined active-user reach."""
    return baskets.reach_portfolio(read_usage(spark, data_dir))


def approx_game_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the performance table using constant memory per game."""
    return estimates.approx_game_performance(read_usage(spark, data_dir))


def approx_game_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 90th percentile of installed game counts among each game's users."""
    return estimates.approx_game_demand_quantiles(read_usage(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of games with high audience overlap using sketches."""
    return estimates.approx_audience_overlap(read_usage(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: user IDs and packages that appear in at least 1% of a month's rows."""
    return estimates.approx_heavy_keys(read_usage(spark, data_dir))


def panel_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records for a deterministic 10% sample of users."""
    return estimates.panel_sample(read_usage(spark, data_dir))


def demand_bootstrap_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bootstrap errors for each category's mean and variance of the game ratio."""
    return estimates.demand_bootstrap_errors(read_usage(spark, data_dir))


def approx_cumulative_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each game category's cumulative distinct users from stored monthly sketches."""
    sketches = estimates.category_sketches(read_usage(spark, data_dir))
    return estimates.estimate_cumulative_reach(
        _store_by_month(sketches, "category-sketches")
    )


def game_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a game-by-month table of performance, game and category demand, and labels."""
    return _store_by_month(
        demand.game_month_panel(read_usage(spark, data_dir)), "game-panel"
    )


def _store_by_month(df: DataFrame, name: str) -> DataFrame:
    path = new_scratch_path(df.sparkSession, name)
    write_monthly_table(df, path)
    return read_monthly_table(df.sparkSession, path, df.schema.toDDL())

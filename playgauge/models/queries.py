"""Query entry points that fit the models to the usage table in a data directory.

Each persisted model is written to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playgauge.models import categories, churn, devices, forecast, regression, segments
from playgauge.models.recommendations import Recommender
from playgauge.plans.months import MonthIndex
from playgauge.plans.scratch import materialize, new_scratch_path
from playgauge.sources.tables import read_usage


def performance_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress a game's log active rate on the means and variances of its users' demand features."""
    return regression.performance_regression(read_usage(spark, data_dir))


def performance_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log active rates on category demand, with game and month fixed effects."""
    return regression.performance_fixed_effects(read_usage(spark, data_dir))


def demand_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two principal components of game users' demand features."""
    return segments.demand_components(read_usage(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster game users by their demand features into five segments shared by all months."""
    features = materialize(
        segments.get_complete_features(read_usage(spark, data_dir)), "features"
    )
    model = segments.Segmentation.fit(features)
    model.save(spark, new_scratch_path(spark, "segmentation"))
    return model.assign(features).select("date", "tdid", "segment", "distance")


def game_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's churn probability and actual outcome per player and game."""
    return churn.game_churn_scores(
        read_usage(spark, data_dir), new_scratch_path(spark, "churn-model")
    )


def game_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new games per user, holding out the latest month for evaluation."""
    usage = read_usage(spark, data_dir)
    training_months = MonthIndex(MonthIndex.of(usage).labels[:-1])
    return Recommender.fit(
        usage, training_months, new_scratch_path(spark, "recommender")
    ).recommend()


def missing_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each package's known category code, if any, and the code predicted from its name."""
    return categories.missing_category_prediction(read_usage(spark, data_dir))


def mau_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each game's active users in the latest month from the preceding months."""
    return forecast.mau_forecast(read_usage(spark, data_dir))


def unusual_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per user id to detect shared ids and test devices."""
    return devices.unusual_devices(read_usage(spark, data_dir))


def screened_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category demand, excluding the shared ids and test devices that distort it."""
    return devices.screened_category_demand(read_usage(spark, data_dir))

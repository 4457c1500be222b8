"""Churn prediction: which active users of a game will stop playing it next month."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lag,
    lead,
    lit,
    log,
    log1p,
    when,
)

from playgauge.functions.usage import any_active, all_not_null, parse_usage_count
from playgauge.models.linear import LinearModel
from playgauge.operators.audiences import game_rows
from playgauge.plans.grouping import window_by
from playgauge.plans.joins import skew_safe_join
from playgauge.plans.months import MonthIndex
from playgauge.plans.scratch import ScratchDir, materialize

CHURN_FEATURES = (
    "habit",
    "played_before",
    "is_new",
    "log_uses",
    "user_activity",
    "log_user_games",
    "game_activity",
    "log_game_users",
)


def game_churn_scores(usage: DataFrame, model_path: str) -> DataFrame:
    """Train and save a churn model, then score it with the last month as the holdout.

    Scores each user and game pair that was active in the second-last month, provided the user is
    still in the panel in the last. The last month determines the ``churned`` label but does not
    affect any ``score``. Returns no rows if there are fewer than three months.
    """
    spark = usage.sparkSession
    months = MonthIndex.of(usage)
    with ScratchDir(spark, "churn") as scratch:
        examples = scratch.save(build_churn_examples(usage, months, scratch))
        model = fit_churn_model(examples.filter(col("month") < months.last - 1))
        model.save(spark, model_path)
        holdout = examples.filter(
            (col("month") == months.last - 1) & (col("month") > 0)
        )
        scored = holdout.withColumn("score", 1 / (1 + exp(-model.predict())))
        return materialize(
            scored.select("tdid", "pkgName", "score", "churned"), "churn"
        )


def build_churn_examples(
    usage: DataFrame, months: MonthIndex, scratch: ScratchDir
) -> DataFrame:
    """Build one labeled example per ``month``, user and played game.

    Only users who are still in the panel the following month are included. ``CHURN_FEATURES`` use
    the current and earlier months; only the ``churned`` label looks ahead.
    """
    user_games = scratch.save(
        game_rows(usage, "tdid", "pkgName")
        .groupBy("tdid", "pkgName", months.position().alias("month"))
        .agg(any_active().alias("active"), F.max(parse_usage_count()).alias("uses"))
    )
    active_log_odds = _smoothed_log_odds(count_if("active"), count("*"))
    user_features = user_games.groupBy("tdid", "month").agg(
        active_log_odds.alias("user_activity"), log(count("*")).alias("log_user_games")
    )
    game_features = user_games.groupBy("pkgName", "month").agg(
        active_log_odds.alias("game_activity"), log(count("*")).alias("log_game_users")
    )
    retained_users = usage.filter(all_not_null("tdid")).select(
        "tdid", (months.position() - 1).alias("month")
    )

    window = window_by("tdid", "pkgName").orderBy("month")
    month_played = when(col("active"), col("month"))
    played = user_games.withColumns(
        {
            "habit": _smoothed_log_odds(
                count(month_played).over(window), count("*").over(window)
            ),
            "played_before": lag(month_played)
            .over(window)
            .eqNullSafe(col("month") - 1),
            "is_new": lag("month").over(window).isNull() & (col("month") > 0),
            "log_uses": log1p(coalesce("uses", lit(0))),
            "churned": ~lead(month_played).over(window).eqNullSafe(col("month") + 1),
        }
    ).filter("active")
    user_features = user_features.join(retained_users.distinct(), ["tdid", "month"])
    examples = skew_safe_join(
        skew_safe_join(played, user_features, ["tdid", "month"]),
        game_features,
        ["pkgName", "month"],
    )
    feature_cols = (col(name).cast("double") for name in CHURN_FEATURES)
    return examples.select("tdid", "pkgName", "month", *feature_cols, "churned")


def fit_churn_model(examples: DataFrame) -> LinearModel:
    """Fit a logistic regression of ``churned`` on ``CHURN_FEATURES`` that predicts log odds."""
    churned_count, total_count = examples.select(
        count_if("churned"), count("*")
    ).first()
    if churned_count in (0, total_count):
        return LinearModel(
            {}, math.log((churned_count + 1) / (total_count - churned_count + 1))
        )
    training = examples.select(
        array_to_vector(array(*CHURN_FEATURES)).alias("features"),
        col("churned").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(training)
    return LinearModel(
        dict(zip(CHURN_FEATURES, model.coefficients.tolist())), model.intercept
    )


def _smoothed_log_odds(successes: Column, trials: Column) -> Column:
    return log((successes + 1) / (trials - successes + 1))

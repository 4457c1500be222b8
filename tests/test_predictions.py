"""Tests for the predictive models: holdout accuracy and absence of data leakage."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from playgauge.models import categories, churn, devices, forecast, queries
from playgauge.models.linear import LinearModel
from playgauge.operators.demand import category_demand
from playgauge.sources.tables import read_usage
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    group_values_by_key,
    make_record,
    usage_table,
)


def holdings(data_dir, condition):
    return set(
        run_reference_sql("holdings", data_dir)
        .filter(condition)
        .select("tdid, pkgName")
        .fetchall()
    )


def invert_last_month_activity(usage):
    is_last_month = col("date") == usage.select(F.max("date")).first()[0]
    is_active = col("is_active")
    return usage.withColumn(
        "is_active", when(is_last_month, ~is_active).otherwise(is_active)
    )


def test_churn_scores_meet_auc_and_calibration_thresholds(spark, medium_data):
    scores = queries.game_churn_scores(spark, medium_data).toPandas()
    churned, retained = (
        scores.score[scores.churned == label].to_numpy() for label in (True, False)
    )
    assert np.greater.outer(churned, retained).mean() >= 0.6
    assert scores.score.mean() == pytest.approx(scores.churned.mean(), abs=0.1)


def test_last_month_sets_churn_labels_without_leaking_into_scores(
    spark, odd_data, tmp_path
):
    usage = read_usage(spark, odd_data)
    scores = churn.game_churn_scores(usage, str(tmp_path / "model"))

    presence = run_reference_sql("presence", odd_data).select("month, tdid").fetchall()
    last_month_users = {user for month, user in presence if month == max(presence)[0]}
    still_active = holdings(odd_data, "active AND month = last_month")
    assert_same_rows(
        scores.drop("score"),
        [
            (user, game, (user, game) not in still_active)
            for user, game in holdings(odd_data, "active AND month = last_month - 1")
            if user in last_month_users
        ],
    )
    assert scores.filter(col("score").between(0, 1)).count() == scores.count() > 0
    assert LinearModel.load(spark, str(tmp_path / "model")).weights.keys() == set(
        churn.CHURN_FEATURES
    )
    perturbed = churn.game_churn_scores(
        invert_last_month_activity(usage), str(tmp_path / "other")
    )
    assert_same_rows(perturbed.drop("churned"), scores.drop("churned"))


def test_forecast_beats_naive_baseline(spark, medium_data):
    games = queries.mau_forecast(spark, medium_data).toPandas()
    error, naive_error = (
        (games[column] - games.actual_num).abs().sum()
        for column in ("forecast_num", "previous_num")
    )
    assert games.forecast_num.ge(0).all()
    assert error < naive_error


def test_forecast_counts_are_exact_and_last_month_does_not_leak(spark, odd_data):
    usage = read_usage(spark, odd_data)
    games = {game for _, game in holdings(odd_data, "month = last_month - 1")}
    previous, actual = (
        Counter(
            game
            for _, game in holdings(odd_data, f"active AND month = last_month - {lag}")
        )
        for lag in (1, 0)
    )
    result = forecast.mau_forecast(usage)
    assert games
    assert_same_rows(
        result.drop("forecast_num"), [(g, previous[g], actual[g]) for g in games]
    )
    perturbed = forecast.mau_forecast(invert_last_month_activity(usage))
    assert_same_rows(perturbed.drop("actual_num"), result.drop("actual_num"))


def test_forecast_and_churn_are_empty_with_only_two_months(spark, tmp_path):
    usage = usage_table(spark, [make_record(month, "u1", "game") for month in "12"])
    assert forecast.mau_forecast(usage).isEmpty()
    assert churn.game_churn_scores(usage, str(tmp_path / "model")).isEmpty()


def test_recommendations_beat_popularity_baseline(spark, large_data):
    training = holdings(large_data, "month < last_month")
    adopted = holdings(large_data, "month = last_month") - training
    popularity = Counter(game for _, game in training)
    ranked_games = sorted(popularity, key=lambda game: (-popularity[game], game))
    baseline = {
        (user, game)
        for user in {user for user, _ in training} & {user for user, _ in adopted}
        for game in [game for game in ranked_games if (user, game) not in training][:10]
    }
    recommendations = (
        queries.game_recommendations(spark, large_data)
        .select("tdid", "pkgName")
        .collect()
    )
    assert len(adopted.intersection(recommendations)) > 1.25 * len(adopted & baseline)


@pytest.mark.parametrize("dataset", ["small_data", "odd_data"])
def test_recommendations_match_brute_force_scoring_on_training_months(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    *train_months, _ = sorted(
        date for date, *_ in run_reference_sql("months", data_dir).fetchall()
    )
    rows = (
        run_reference_sql("game_rows", data_dir)
        .select("tdid, pkgName, type_code, date")
        .fetchall()
    )
    rows = [row for row in rows if None not in row and row[3] in train_months]
    installs = group_values_by_key((user, game, date) for user, game, _, date in rows)
    code_by_game = {
        game: min(codes, key=lambda code: (-codes.count(code), code))
        for (game,), codes in group_values_by_key(row[1:3] for row in rows).items()
    }
    momentum = Counter()
    installs_by_code = Counter(code_by_game[game] for _, game in installs)
    for (_, game), dates in installs.items():
        momentum[game] += math.ceil(
            0.6 ** train_months[::-1].index(min(dates)) * 1_000_000
        )

    actual = sorted(queries.game_recommendations(spark, data_dir).collect())
    recs_by_user = group_values_by_key((row.tdid, row) for row in actual)
    for (user,), games in group_values_by_key(installs).items():
        user_code_counts = Counter(code_by_game[game] for game in games)
        lifts = {
            code: (user_code_counts[code] * len(installs) / install_count + 8)
            / (len(games) + 8)
            for code, install_count in installs_by_code.items()
        }
        scores = {
            game: lifts[code] * momentum[game] / momentum.total()
            for game, code in code_by_game.items()
            if game not in games
        }
        top_scores = pytest.approx(sorted(scores.values(), reverse=True)[:10], rel=1e-9)
        assert [scores[row.pkgName] for row in recs_by_user[user,]] == top_scores
        assert [row.score for row in recs_by_user[user,]] == top_scores
        assert [row.place for row in recs_by_user[user,]] == list(
            range(1, len(recs_by_user[user,]) + 1)
        )


def test_category_prediction_beats_majority_class_baseline(spark, medium_data):
    packages = queries.missing_category_prediction(spark, medium_data).toPandas()
    labeled = packages.dropna(subset="known_code")
    assert set(packages.predicted_code) <= set(labeled.known_code)
    assert packages.predicted_game.eq(packages.predicted_code.str.contains("T2")).all()
    correct_count = (labeled.predicted_code == labeled.known_code).sum()
    assert correct_count >= 4 * labeled.known_code.value_counts().max()


def test_known_code_is_most_frequent_code_per_package(spark, odd_data):
    df = (
        read_usage(spark, odd_data)
        .dropna(subset="pkgName")
        .select("pkgName", "type_code")
    )
    expected = [
        (
            name,
            min(
                set(codes) - {None},
                key=lambda code: (-codes.count(code), code),
                default=None,
            ),
        )
        for (name,), codes in group_values_by_key(df.collect()).items()
    ]
    actual = queries.missing_category_prediction(spark, odd_data).dropna(
        subset="predicted_code"
    )
    assert_same_rows(actual.select("pkgName", "known_code"), expected)


@pytest.mark.parametrize(
    ("codes", "predictions"),
    [
        ({"a.quiz": "T201", "other": None}, {"a.quiz": None, "other": "T201"}),
        ({"a.quiz": "T201", "b.quiz": "T101"}, {"a.quiz": "T101", "b.quiz": "T201"}),
    ],
)
def test_package_label_does_not_leak_into_its_own_prediction(spark, codes, predictions):
    usage = usage_table(
        spark, [make_record("m", "u1", name, code=code) for name, code in codes.items()]
    )
    actual = categories.missing_category_prediction(usage).select(
        "pkgName", "predicted_code"
    )
    assert dict(actual.collect()) == predictions


def test_shared_ids_and_test_devices_are_flagged_and_excluded(spark):
    normal_records = [
        make_record(
            month,
            f"phone {phone}",
            f"app {phone + app}",
            code="T101" if app % 3 else "T201",
        )
        for month in "123"
        for phone in range(60)
        for app in range(5 + phone % 6)
    ]
    normal_records += [
        make_record("1", None, "app 1"),
        make_record("1", "no packages", None),
    ]
    test_device_records = [
        make_record("1", "bench", f"app {app}", code="T101") for app in range(300)
    ]
    shared_id_records = [
        make_record("2", "shared", f"app {app}", active=copy % 2 == 0)
        for app in range(4)
        for copy in range(30)
    ]
    usage = usage_table(spark, normal_records + test_device_records + shared_id_records)

    outliers = (
        devices.unusual_devices(usage)
        .filter("is_unusual")
        .select("tdid", "main_signal")
    )

    assert dict(outliers.collect()) == {
        "bench": "many_apps",
        "shared": "repeated_records",
    }
    assert_same_rows(
        devices.screened_category_demand(usage),
        category_demand(usage_table(spark, normal_records)),
    )


def test_placeholder_id_has_highest_anomaly_score_and_outliers_are_rare(
    spark, medium_data
):
    device_scores = queries.unusual_devices(spark, medium_data).toPandas()
    assert device_scores.score.idxmax() == device_scores.row_num.idxmax()
    assert 0 < device_scores.is_unusual.mean() < 0.02

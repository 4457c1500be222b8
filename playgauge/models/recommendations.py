"""Recommend new games to each user.

A game's score is its *momentum* (its share of recency-weighted adoptions) times the user's *lift*
for its category (how much more likely they are than the average user to adopt a game from it). A
user's best games are therefore at the top of their categories' rankings or the overall ranking.
Generating candidates from only those top ranks gives exactly the same results as scoring the full
cross join of users and games.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    when,
)

from playgauge.functions.statistics import max_by_with_tiebreak
from playgauge.functions.usage import all_not_null
from playgauge.operators.audiences import game_rows
from playgauge.plans.joins import skew_safe_join
from playgauge.plans.months import MonthIndex
from playgauge.plans.ranking import with_distributed_rank, top_n_per_group
from playgauge.plans.scratch import ScratchDir
from playgauge.session import get_shuffle_partitions

# Sentinel key for the ranking of all games. No game category has this code.
_OVERALL_CHART = ""
# Weights are scaled to integer millionths and rounded up, so sums and ties do not depend on row
# order and even the oldest adoption has a nonzero weight.
_WEIGHT_SCALE = 1_000_000
_RANKS_PER_ROW = 4096


@dataclass(frozen=True)
class Recommender:
    """A persisted recommendation model.

    ``charts`` holds the per-category and overall game rankings, ``tastes`` the users' category
    preferences, and ``owned`` the games each user has had.
    """

    charts: DataFrame
    tastes: DataFrame
    owned: DataFrame

    @classmethod
    def fit(
        cls,
        usage: DataFrame,
        months: MonthIndex,
        path: str,
        decay: float = 0.6,
        prior_games: float = 8.0,
    ) -> Recommender:
        """Fit the model on the given months and write it to a new directory at ``path``.

        An adoption's weight is multiplied by ``decay`` each month. Each user's preferences are
        smoothed toward the global average with a pseudo-count of ``prior_games`` games.
        """
        spark = usage.sparkSession
        records = game_rows(usage.filter(months.contains()), "tdid", "pkgName")
        age = months.last - F.min(months.position())
        adoptions = records.groupBy("tdid", "pkgName").agg(
            ceil(F.pow(lit(decay), age) * _WEIGHT_SCALE).alias("weight")
        )
        adoptions.write.parquet(f"{path}/owned")
        owned = spark.read.parquet(f"{path}/owned")
        total_weight, total_owned = owned.select(F.sum("weight"), count("*")).first()
        popularity = owned.groupBy("pkgName").agg(
            (F.sum("weight") / total_weight).alias("momentum"),
            count("*").alias("user_num"),
        )
        with ScratchDir(spark, "recommender") as scratch:
            games = scratch.save(
                popularity.join(_get_primary_category_codes(records), "pkgName")
            )
            _build_charts(games, scratch).write.parquet(f"{path}/charts")
            _compute_user_preferences(
                owned, games, total_owned, prior_games
            ).write.parquet(f"{path}/tastes")
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Recommender:
        tables = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("charts", "tastes", "owned")
        )
        return cls(*tables)

    def recommend(self, top_n: int = 10) -> DataFrame:
        """Return each user's ``top_n`` highest-scoring games, excluding any they have had."""
        # This cutoff leaves enough candidates even if the user's own games rank highest.
        max_rank = col("game_num") + top_n
        first_rank = col("first_rank")
        num_partitions = get_shuffle_partitions(self.tastes.sparkSession)
        chunk_starts = sequence(lit(1), max_rank, lit(_RANKS_PER_ROW))
        ranks = sequence(first_rank, least(first_rank + _RANKS_PER_ROW - 1, max_rank))
        candidate_ranks = (
            self.tastes.withColumn("first_rank", explode(chunk_starts))
            # Spread the rank chunks across partitions to avoid skew from ids with nearly every game.
            .repartition(num_partitions, "tdid", "chart", "first_rank").withColumn(
                "rank", explode(ranks)
            )
        )
        scores = (
            skew_safe_join(candidate_ranks, self.charts, ["chart", "rank"])
            .groupBy("tdid", "pkgName")
            .agg(F.max(col("lift") * col("momentum")).alias("score"))
            .join(self.owned, ["tdid", "pkgName"], "left_anti")
        )
        top_games = top_n_per_group(scores, ["tdid"], [desc("score"), "pkgName"], top_n)
        return top_games.select("tdid", "place", "pkgName", "score")


def _get_primary_category_codes(records: DataFrame) -> DataFrame:
    counts = records.groupBy("pkgName", "type_code").count()
    return counts.groupBy("pkgName").agg(
        max_by_with_tiebreak("type_code", by="count").alias("type_code")
    )


def _explode_category_and_overall_charts(games: DataFrame) -> DataFrame:
    return games.withColumn("chart", explode(array("type_code", lit(_OVERALL_CHART))))


def _build_charts(games: DataFrame, scratch: ScratchDir) -> DataFrame:
    entries = _explode_category_and_overall_charts(games).select(
        "chart", "pkgName", "momentum"
    )
    return with_distributed_rank(
        entries, ["chart"], [desc("momentum"), "pkgName"], scratch
    )


def _compute_user_preferences(
    owned: DataFrame, games: DataFrame, total_owned: int, prior_games: float
) -> DataFrame:
    """Compute each user's game count and lift per chart.

    The overall chart gets the lift of a category in which the user has no games.
    """
    category_shares = games.groupBy(col("type_code").alias("chart")).agg(
        (F.sum("user_num") / total_owned).alias("share")
    )
    counts = (
        _explode_category_and_overall_charts(skew_safe_join(owned, games, ["pkgName"]))
        .groupBy("tdid", "chart")
        .agg(count("*").alias("game_num"))
        .withColumn("all_games", F.max("game_num").over(Window.partitionBy("tdid")))
    )
    normalized_count = when(
        all_not_null("share"), col("game_num") / col("share")
    ).otherwise(0.0)
    lift = (normalized_count + prior_games) / (col("all_games") + prior_games)
    return skew_safe_join(counts, category_shares, ["chart"], "left").select(
        "tdid", "chart", "game_num", lift.alias("lift")
    )

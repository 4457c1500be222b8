"""Principal component analysis and k-means segmentation of game users' demand features."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    log1p,
    sqrt,
    stddev_samp,
    struct,
    transform,
    when,
    zip_with,
)

from playgauge.functions.usage import all_not_null
from playgauge.operators.profiles import COUNT_FEATURES, FEATURES, user_demand_features
from playgauge.plans.concurrency import run_concurrently
from playgauge.plans.joins import create_local_table
from playgauge.plans.least_squares import (
    RANK_TOLERANCE,
    column_scales,
    compute_triangular_factor,
)
from playgauge.plans.scratch import ScratchDir

_MODEL_SCHEMA = (
    "means array<double>, scales array<double>, centres array<array<double>>"
)
# Iteration limit for each k-means restart. The best restart is then refined until it converges.
_TRIAL_MAX_ITERATIONS = 100


def get_complete_features(usage: DataFrame) -> DataFrame:
    """Return the user-month rows in which all six demand features are non-null."""
    return user_demand_features(usage).filter(all_not_null("ratio_game"))


def demand_components(usage: DataFrame, num_components: int = 2) -> DataFrame:
    """Compute the leading principal components of the six features' correlation matrix.

    Each component's sign is chosen so that its largest absolute loading is positive. Returns no
    rows if any feature is constant.
    """
    factor = compute_triangular_factor(
        get_complete_features(usage), [lit(1), *FEATURES]
    )
    centred = factor.r[1:, 1:]
    norms = np.linalg.norm(centred, axis=0)
    rows = []
    if np.all(norms > RANK_TOLERANCE * column_scales(factor)[1:]):
        _, singular_values, components = np.linalg.svd(centred / norms)
        for index, component in enumerate(components[:num_components]):
            loadings = component * np.sign(component[np.argmax(np.abs(component))])
            variance_share = singular_values[index] ** 2 / len(FEATURES)
            rows += [
                (index + 1, name, loading, variance_share)
                for name, loading in zip(FEATURES, loadings)
            ]
    schema = "component bigint, feature string, loading double, variance_share double"
    return create_local_table(usage.sparkSession, rows, schema)


@dataclass(frozen=True)
class Segmentation:
    """A k-means model over the six standardized features, with counts log1p-transformed first."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, features: DataFrame, segments: int = 5, restarts: int = 4
    ) -> Segmentation:
        """Fit k-means to the output of ``get_complete_features``, keeping the lowest-cost restart.

        The features are small counts, so even billions of users have few distinct profiles.
        Clustering the deduplicated profiles, weighted by user count, gives the same centres.
        """
        spark = features.sparkSession
        feature_cols = _feature_columns()
        stddevs = (
            when(F.min(x) < F.max(x), stddev_samp(x)).otherwise(1.0)
            for x in feature_cols
        )
        means, scales, row_count = features.select(
            array(*map(avg, feature_cols)), array(*stddevs), count("*")
        ).first()
        if not row_count:
            return cls([0.0] * len(feature_cols), scales, [[0.0] * len(feature_cols)])

        model = cls(means, scales, [])
        with ScratchDir(spark, "segments") as scratch:
            profiles = scratch.save(features.groupBy(*FEATURES).count())
            points = profiles.select(
                array_to_vector(model._point()).alias("features"), "count"
            )
            fit_tasks = [
                partial(_fit_k_means, points, segments, seed)
                for seed in range(restarts)
            ]
            _, centres = min(run_concurrently(spark, fit_tasks))
            return replace(model, centres=centres)._settled(profiles, segments)

    def assign(self, features: DataFrame) -> DataFrame:
        """Add the nearest centre's index as ``segment`` and the Euclidean ``distance`` to it."""

        def squared_distance(centre: Column) -> Column:
            squared_diffs = zip_with("_point", centre, lambda x, y: (x - y) * (x - y))
            return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

        min_squared_distance = array_min("_squares")
        return (
            features.withColumn("_point", self._point())
            .withColumn("_squares", transform(lit(self.centres), squared_distance))
            .withColumn("segment", array_position("_squares", min_squared_distance) - 1)
            .withColumn("distance", sqrt(min_squared_distance))
            .drop("_point", "_squares")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaling parameters and centres to ``path``, which must not already exist."""
        row = (self.means, self.scales, self.centres)
        create_local_table(spark, [row], _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Segmentation:
        return cls(*spark.read.schema(_MODEL_SCHEMA).parquet(path).first())

    def _point(self) -> Column:
        scaling = zip(_feature_columns(), self.means, self.scales)
        return array(*((x - mean) / scale for x, mean, scale in scaling))

    def _settled(self, profiles: DataFrame, segments: int) -> Segmentation:
        """Run Lloyd's algorithm to convergence, reseeding empty clusters with the farthest point.

        Every step that changes a centre lowers the total squared distance, so the loop terminates.
        """
        model, weight = self, col("count")
        centroid = array(
            *(
                F.sum(self._point()[axis] * weight) / F.sum(weight)
                for axis in range(len(FEATURES))
            )
        )
        outlier = F.max(struct("distance", self._point()))
        while True:
            clusters = sorted(
                model.assign(profiles)
                .groupBy("segment")
                .agg(centroid, outlier)
                .collect()
            )
            centres = [centre for _, centre, _ in clusters]
            max_distance, farthest_point = max(row[2] for row in clusters)
            if len(centres) < segments and max_distance > RANK_TOLERANCE:
                centres.append(farthest_point)
            if len(centres) == len(model.centres) and np.allclose(
                centres, model.centres, rtol=0
            ):
                return model
            model = replace(model, centres=centres)


def _feature_columns() -> list[Column]:
    return [log1p(name) if name in COUNT_FEATURES else col(name) for name in FEATURES]


def _fit_k_means(
    points: DataFrame, segments: int, seed: int
) -> tuple[float, list[list[float]]]:
    # The block solver fails when there are fewer distinct points than centres.
    model = KMeans(
        k=segments,
        weightCol="count",
        seed=seed,
        maxIter=_TRIAL_MAX_ITERATIONS,
        tol=1e-10,
        solver="row",
    ).fit(points)
    centres = sorted(centre.tolist() for centre in model.clusterCenters())
    return model.summary.trainingCost, centres

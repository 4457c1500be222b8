"""A fitted linear model that is applied as a column expression and stored as a small table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession

from playgauge.functions.statistics import weighted_sum
from playgauge.plans.joins import create_local_table

_SCHEMA = "term string, weight double"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with weights keyed by column name and an intercept."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    def predict(self) -> Column:
        return weighted_sum(self.weights, self.intercept)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to ``path``, which must not already exist."""
        terms = [("intercept", self.intercept), *self.weights.items()]
        create_local_table(spark, terms, _SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        terms = dict(spark.read.schema(_SCHEMA).parquet(path).collect())
        intercept = terms.pop("intercept")
        return cls(terms, intercept)

"""Input tables, holdout split and surrogate key shared by the named queries and corpus pipeline."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

logger = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_CONFIG = "spark.playgauge.surrogate.secret"
_PUBLIC_FALLBACK_KEY = "public key for trial runs"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 20% holdout set reserved for evaluation."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate key, or log a warning and fall back to a public one."""
    if key := spark.conf.get(SURROGATE_KEY_CONFIG, None):
        return key
    logger.warning(
        "%s is not set, so anyone can test guesses against the surrogates",
        SURROGATE_KEY_CONFIG,
    )
    return _PUBLIC_FALLBACK_KEY

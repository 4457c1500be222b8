"""Read the Parquet tables in a data directory with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playgauge import schema

USAGE_TABLE = "app_usage.parquet"


def read_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loaded usage records. ``seq`` gives their input order."""
    return spark.read.schema(schema.USAGE_SCHEMA).parquet(f"{data_dir}/{USAGE_TABLE}")


def read_late_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records that arrived after their month was loaded. They may contain duplicates."""
    return spark.read.schema(schema.LATE_USAGE_SCHEMA).parquet(
        f"{data_dir}/late_usage.parquet"
    )


def read_shard_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered CSV shards, one row per line."""
    return spark.read.schema(schema.SHARD_LINES_SCHEMA).parquet(
        f"{data_dir}/shard_lines.parquet"
    )


def read_shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manifest that maps shards to months."""
    return spark.read.schema(schema.MANIFEST_SCHEMA).parquet(
        f"{data_dir}/shard_manifest.parquet"
    )

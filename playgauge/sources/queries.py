"""Queries that run the readers, validations and writers on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playgauge.functions.usage import is_game
from playgauge.plans.scratch import ScratchDir, materialize, new_scratch_path
from playgauge.schema import USAGE_SCHEMA
from playgauge.sources import archive, monthly
from playgauge.sources.loading import scan_shards
from playgauge.sources.manifest import collect_manifest_entries
from playgauge.sources.tables import read_shard_lines, read_shard_manifest, read_usage


def scan_headerless_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all shards listed as headerless, mapping columns by position."""
    return _scan_manifest_shards(spark, data_dir, has_header=False)


def scan_headered_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all shards listed as having a header, mapping columns by each shard's own header."""
    return _scan_manifest_shards(spark, data_dir, has_header=True)


def shard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manifest with the delivered shards."""
    manifest = read_shard_manifest(spark, data_dir)
    return archive.shard_audit(read_shard_lines(spark, data_dir), manifest)


def bad_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a quarantine table of all malformed lines, with their locations and reasons."""
    return materialize(
        archive.find_malformed_lines(read_shard_lines(spark, data_dir)), "quarantine"
    )


def write_monthly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export game records by month, overwrite the latest month, and read the result back."""
    games = read_usage(spark, data_dir).filter(is_game())
    path = new_scratch_path(spark, "export")
    sort_by = ["type_code", "pkgName", "seq"]
    monthly.write_monthly_csv(games, path, sort_by)
    latest_month = games.select(F.max("date")).first()[0]
    if latest_month is not None:
        monthly.write_monthly_csv(
            games.filter(col("date") == latest_month), path, sort_by, [latest_month]
        )
    return monthly.read_monthly_csv(spark, path, USAGE_SCHEMA)


def _scan_manifest_shards(
    spark: SparkSession, data_dir: str, has_header: bool
) -> DataFrame:
    entries = collect_manifest_entries(read_shard_manifest(spark, data_dir))
    shard_paths = [entry.path for entry in entries if entry.has_header == has_header]
    with ScratchDir(spark, "shards") as scratch:
        shard_dir = archive.restore_shards(read_shard_lines(spark, data_dir), scratch)
        return scan_shards(spark, shard_dir, shard_paths, has_header)

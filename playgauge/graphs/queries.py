"""Graph queries over the usage table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playgauge.graphs import communities, identity, switching
from playgauge.sources.tables import read_usage


def app_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group packages into apps by transitively matching shared hashes."""
    return identity.app_identity_groups(read_usage(spark, data_dir))


def game_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count switches where a user drops one game and adds another in the same month."""
    return switching.game_switching(read_usage(spark, data_dir))


def game_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score games by PageRank in the graph of user switches."""
    return switching.game_centrality(read_usage(spark, data_dir))


def game_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster games into submarkets by audience overlap, across category codes."""
    return communities.game_communities(read_usage(spark, data_dir))

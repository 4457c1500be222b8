"""Queries that replay the tables in a data directory through the streaming jobs in several runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playgauge.plans.scratch import ScratchDir, new_scratch_path
from playgauge.sources.archive import restore_shards
from playgauge.sources.tables import (
    read_late_usage,
    read_shard_lines,
    read_shard_manifest,
    read_usage,
)
from playgauge.streaming.catalog import LiveCatalog
from playgauge.streaming.ingest import ShardIngest

"""Build the game catalog from a stream of usage records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playgauge.operators.audiences import select_catalog_rows
from playgauge.schema import CATALOG_SCHEMA
from playgauge.sources.journal import Journal
from playgauge.streaming.base import StreamingJob, first_seen


class LiveCatalog(StreamingJob):
    """Deduplicates monthly catalog entries, appending each when it first appears in the stream."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._entries = Journal(
            spark, f"{output_dir}/catalog", CATALOG_SCHEMA, by_month=False
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return first_seen(select_catalog_rows(stream))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._entries.commit(batch, batch_id)

    def read(self) -> DataFrame:
        return self._entries.read().drop("revision")

"""Ingest CSV shards as they arrive in a landing directory.

The stream reports new files, and a ledger tracks which files were ingested for each manifest entry.
A file is pending if it is in the manifest and has arrived but is not in the ledger. Rows become
visible only once committed to the ledger, so interrupted or replayed batches create no duplicates.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from playgauge.files import FileSystem
from playgauge.functions.csv_fields import Dialect
from playgauge.functions.usage import is_game
from playgauge.plans.concurrency import run_concurrently
from playgauge.plans.joins import broadcast_if_small, create_local_table
from playgauge.plans.ranking import first_row_per_group
from playgauge.plans.scratch import ScratchDir
from playgauge.schema import FIELD_NAMES, LOADED_USAGE_SCHEMA, QUARANTINE_SCHEMA
from playgauge.sources import delivery
from playgauge.sources.journal import Journal
from playgauge.sources.manifest import ManifestEntry, collect_manifest_entries
from playgauge.sources.shards import read_shards, enumerate_shard_files
from playgauge.streaming.base import StreamingJob

# The key of a manifest entry, stable even if other entries are later inserted before it.
# ``repeat`` increments for each duplicate of an entry within the same list.
_SLOT_KEYS = ["date", "path", "has_header", "repeat"]
_SLOT_SCHEMA = "date string, path string, has_header boolean, repeat int"
_PART_SCHEMA = (
    f"file_id int, {_SLOT_SCHEMA}, order bigint, file string, part string, head string"
)
_LEDGER_SCHEMA = (
    f"{_PART_SCHEMA}, before bigint, record_num bigint, usage_revision bigint, "
    "quarantine_revision bigint"
)
_ARRIVAL_SCHEMA = "file string, places array<string>"


class ShardIngest(StreamingJob):
    """Appends each manifest shard's records exactly once to ``usage/``, partitioned by date.

    Files must be moved into the landing directory atomically, but files and shard parts may arrive
    in any order. A file missing from the manifest stays in ``unlisted_files`` until the job is
    started with a manifest that lists it. Unlike in a batch load, a rejected shard affects only
    its own records: its lines go to ``quarantine/``, along with malformed lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        landing_dir: str,
        manifest: DataFrame,
        dialect: Dialect = Dialect(),
    ) -> None:
        super().__init__(spark, output_dir)
        self._dialect = dialect
        self._landing = FileSystem(spark, landing_dir).absolute(landing_dir)
        self._slots = _slots(collect_manifest_entries(manifest))
        self._arrived = Journal(
            spark, f"{output_dir}/arrived", _ARRIVAL_SCHEMA, by_month=False
        )
        self._ledger = Journal(
            spark, f"{output_dir}/ledger", _LEDGER_SCHEMA, by_month=False
        )
        self._usage = Journal(
            spark, f"{output_dir}/usage", f"{LOADED_USAGE_SCHEMA}, file_id int"
        )
        self._quarantine = Journal(
            spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA, by_month=False
        )

    def arrivals(self, files_per_batch: int = 10_000) -> DataFrame:
        """Return the stream of files arriving in the landing directory, to pass to ``start``."""
        # Moving a file preserves its mtime, and the default maxFileAge skips files over a week old.
        return self.spark.readStream.load(
            self._landing,
            "binaryFile",
            "path string, modificationTime timestamp, length bigint, content binary",
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge="36500d",
        )

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Backfill files that arrived before the manifest listed them, then start the query."""
        if self._arrived.revisions():
            self._take_in(self._arrived.read())
        return super().start(stream, trigger_interval)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(col("_metadata.file_path").alias("file"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        files = [
            (file, delivery.get_file_candidate_paths(self._landing, file))
            for (file,) in batch.collect()
        ]
        arrivals_df = create_local_table(self.spark, files, _ARRIVAL_SCHEMA)
        self._arrived.commit(arrivals_df.coalesce(1), batch_id)
        self._take_in(arrivals_df)
        for journal in (self._arrived, self._ledger):
            journal.compact(lambda df: df.hint("rebalance"))

    def read(self) -> DataFrame:
        """Return the ingested records. ``seq`` is the 1-based input position within each month."""
        manifest_order = self._entries().select(
            *_SLOT_KEYS, col("order").alias("listed")
        )
        month_window = Window.partitionBy("date").orderBy(
            asc_nulls_last("listed"), "order", *_SLOT_KEYS, "part"
        )
        seq_offset = (
            F.sum("record_num").over(month_window) - col("record_num") - col("before")
        )
        offsets_df = (
            self._taken()
            .join(manifest_order, _SLOT_KEYS, "left")
            .select(
                col("usage_revision").alias("revision"),
                "file_id",
                seq_offset.alias("shift"),
            )
        )
        return (
            self._usage.read()
            .join(
                broadcast_if_small(offsets_df, self._ledger.read().count()),
                ["revision", "file_id"],
            )
            .select(
                *FIELD_NAMES, "date", (col("seq") + col("shift")).alias("seq"), "path"
            )
        )

    def read_quarantine(self) -> DataFrame:
        """Return the quarantined lines with their file, line number and reason."""
        lines = self._quarantine.read()
        ingested_files = self._taken().withColumnRenamed(
            "quarantine_revision", "revision"
        )
        current_lines = lines.join(
            ingested_files, ["revision", "date", "path", "file"], "left_semi"
        )
        return current_lines.select(*lines.columns).drop("revision")

    def unlisted_files(self) -> DataFrame:
        """Return the files that have arrived but match no manifest entry."""
        arrivals_df = self._arrived.read()
        return arrivals_df.join(self._match(arrivals_df), "file", "left_anti").select(
            "file"
        )

    def summary(self) -> DataFrame:
        """Return row, user and package counts per month and shard."""
        return (
            self.read()
            .groupBy("date", "path")
            .agg(
                count("*").alias("row_num"),
                count_if(is_game()).alias("game_rows"),
                count_if("is_active").alias("active_rows"),
                count_distinct("tdid").alias("user_num"),
                count_distinct("pkgName").alias("package_num"),
            )
        )

    def _entries(self) -> DataFrame:
        rows = [
            (*entry_key, entry.order, delivery.get_shard_candidate_paths(entry.path))
            for entry, entry_key in self._slots.items()
        ]
        return create_local_table(
            self.spark, rows, f"{_SLOT_SCHEMA}, order bigint, places array<string>"
        )

    def _match(self, arrivals_df: DataFrame) -> DataFrame:
        """Join arrived files to manifest entries, returning one row per match."""
        candidate_path = explode("places").alias("place")
        return arrivals_df.select("file", candidate_path).join(
            self._entries().select(*_SLOT_KEYS, candidate_path), "place"
        )

    def _taken(self) -> DataFrame:
        """Return the latest ledger row for each manifest entry and file."""
        latest_df = first_row_per_group(
            self._ledger.read(), [*_SLOT_KEYS, "file"], desc("revision")
        )
        return latest_df.drop("revision")

    def _take_in(self, arrivals_df: DataFrame) -> None:
        if shards := self._outstanding(arrivals_df):
            self._append(shards)

    def _outstanding(self, arrivals_df: DataFrame) -> list[delivery.Shard]:
        """Return the shards with new files, each limited to the files that need to be read.

        A late part that sorts before the ingested parts changes the shard's first line. The other
        parts are then reprocessed, and their previous rows are superseded.
        """
        ledger = self._ledger.read()
        pending_df = self._match(arrivals_df).join(
            ledger, [*_SLOT_KEYS, "file"], "left_anti"
        )
        progress_df = (
            pending_df.select(*_SLOT_KEYS).distinct().join(ledger, _SLOT_KEYS, "left")
        )
        ingested = set(
            map(tuple, progress_df.select(*_SLOT_KEYS, "file", "head").collect())
        )
        pending_keys = {row[: len(_SLOT_KEYS)] for row in ingested}
        entries = [
            entry
            for entry, entry_key in self._slots.items()
            if entry_key in pending_keys
        ]
        shards = []
        for shard in delivery.inspect_shards(
            self.spark, self._landing, entries, self._dialect
        ):
            entry_key = self._slots[shard.entry]
            if files := [
                file
                for file in shard.files
                if (*entry_key, file, shard.head) not in ingested
            ]:
                shards.append(shard._replace(files=files))
        return shards

    def _append(self, shards: Sequence[delivery.Shard]) -> None:
        def build_part_row(file_id: int, shard: delivery.Shard, file: str) -> tuple:
            entry = shard.entry
            sort_key = delivery.natural_order(file)
            return file_id, *self._slots[entry], entry.order, file, sort_key, shard.head

        parts_df = create_local_table(
            self.spark,
            [build_part_row(*row) for row in enumerate_shard_files(shards)],
            _PART_SCHEMA,
        )
        with ScratchDir(self.spark, "ingest") as scratch:
            parsed = read_shards(self.spark, shards, scratch, self._dialect)
            append_jobs = [
                lambda: self._usage.append(parsed.records.drop("line_no")),
                lambda: self._quarantine.append(parsed.dropped),
            ]
            usage_revision, quarantine_revision = run_concurrently(
                self.spark, append_jobs
            )
            self._ledger.append(
                parts_df.join(parsed.files, "file_id", "left")
                .withColumn("usage_revision", lit(usage_revision).cast("long"))
                .withColumn(
                    "quarantine_revision", lit(quarantine_revision).cast("long")
                )
                .hint("rebalance")
            )


def _slots(entries: Sequence[ManifestEntry]) -> dict[ManifestEntry, tuple]:
    occurrences, entry_keys = Counter(), {}
    for entry in entries:
        base_key = entry.date, entry.path, entry.has_header
        entry_keys[entry] = (*base_key, occurrences[base_key])
        occurrences[base_key] += 1
    return entry_keys

"""Exact game performance, merged from partial aggregates of separate shard batches (pieces).

Distinct user counts are not additive, so each piece is only pre-aggregated to a mergeable grain:
one row per user and game, plus one row for all of a user's remaining records.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playgauge.functions.csv_fields import Dialect
from playgauge.jobs.results import write_result
from playgauge.operators.audiences import preaggregate_usage
from playgauge.operators.performance import game_performance
from playgauge.plans.concurrency import run_concurrently
from playgauge.plans.joins import create_local_table
from playgauge.plans.scratch import ScratchDir
from playgauge.schema import QUARANTINE_SCHEMA
from playgauge.sources import loading
from playgauge.sources.delivery import inspect_shards
from playgauge.sources.manifest import ManifestEntry, collect_manifest_entries
from playgauge.sources.monthly import read_monthly_table, write_monthly_table
from playgauge.sources.shards import read_shards

PARTIAL_SUMMARY_SCHEMA = (
    "date string, tdid string, type_code string, pkgName string, is_active boolean"
)


def by_list(entry: ManifestEntry) -> str:
    """Assign a shard to the ``headered`` or ``headerless`` piece."""
    return "headered" if entry.has_header else "headerless"


def store_piece(
    records: DataFrame, output_folder: str, piece: str, months: Sequence[str]
) -> None:
    """Overwrite the given months of a piece with the partial aggregates of its records."""
    write_monthly_table(
        preaggregate_usage(records), f"{output_folder}/pieces/{piece}", months
    )


def merge_pieces(
    spark: SparkSession,
    output_folder: str,
    pieces: Sequence[str],
    months: Sequence[str],
) -> None:
    """Write ``perf/`` using only the stored pieces. Duplicates in ``pieces`` have no effect."""
    piece_dfs = (
        read_monthly_table(
            spark, f"{output_folder}/pieces/{piece}", PARTIAL_SUMMARY_SCHEMA
        )
        for piece in pieces
    )
    partials_df = reduce(
        DataFrame.unionByName,
        piece_dfs,
        create_local_table(spark, [], PARTIAL_SUMMARY_SCHEMA),
    )
    performance_df = game_performance(partials_df.filter(col("date").isin(*months)))
    write_result(performance_df, output_folder, "perf", months)


def run_in_batches(
    input_folder: str,
    manifest: DataFrame,
    output_folder: str,
    months: Sequence[str] | None = None,
    piece_of: Callable[[ManifestEntry], str] = by_list,
    dialect: Dialect = Dialect(),
) -> list[loading.MonthReport]:
    """Pre-aggregate each piece separately under ``pieces/``, then merge them into ``perf/``."""
    spark = manifest.sparkSession
    shards = inspect_shards(
        spark, input_folder, collect_manifest_entries(manifest, months), dialect
    )
    accepted_shards = loading.filter_accepted_shards(shards)
    accepted_months = sorted({shard.entry.date for shard in accepted_shards})
    shards_by_piece = defaultdict(list)
    for shard in accepted_shards:
        shards_by_piece[piece_of(shard.entry)].append(shard)

    counts = []
    dropped_df = create_local_table(spark, [], QUARANTINE_SCHEMA)
    with ScratchDir(spark, "dropped") as dropped_scratch:
        for piece, piece_shards in shards_by_piece.items():
            with ScratchDir(spark, "piece") as piece_scratch:
                parsed = read_shards(spark, piece_shards, piece_scratch, dialect)
                actions = [
                    partial(
                        store_piece,
                        parsed.records,
                        output_folder,
                        piece,
                        accepted_months,
                    ),
                    parsed.counts.collect,
                    partial(dropped_scratch.save, parsed.dropped),
                ]
                _, piece_counts, piece_dropped_df = run_concurrently(spark, actions)
            counts += piece_counts
            dropped_df = dropped_df.unionByName(piece_dropped_df)
        report = loading.build_month_reports(shards, counts)
        writes = [
            partial(
                merge_pieces,
                spark,
                output_folder,
                list(shards_by_piece),
                accepted_months,
            ),
            partial(loading.write_findings, report, dropped_df, output_folder),
        ]
        run_concurrently(spark, writes)
    return report

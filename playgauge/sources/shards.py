"""Parse CSV shards into typed usage records, preserving input order.

All shards are read in one scan regardless of their headers, and large files are split across tasks
as usual. Parsed lines are staged once in columnar form, so downstream queries never reparse text.
Input order is recovered without sorting or shuffling the data: each task numbers the lines and
records it reads, and a small table with one row per file block supplies the cumulative offsets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    transform,
    when,
)

from playgauge.files import escape_glob
from playgauge.functions.csv_fields import (
    Dialect,
    field_value,
    classify_malformed_line,
    parse_flag,
    split_fields,
)
from playgauge.functions.usage import all_not_null
from playgauge.plans.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    create_local_table,
)
from playgauge.plans.scratch import ScratchDir
from playgauge.schema import FIELD_NAMES
from playgauge.sources.delivery import Shard
from playgauge.sources.multiline import merge_record_fragments, read_records

# Session config key for a comma-separated list of additional null tokens.
EXTRA_NULL_TOKENS_KEY = "spark.playgauge.shards.moreNullTokens"


@dataclass(frozen=True)
class ParsedShards:
    """Parsed shard data, valid only while the ``ScratchDir`` it was staged in is open.

    ``records`` has the usage fields, ``date``, ``seq`` (the 1-based input position within the
    month), ``path``, ``file_id`` and the ``line_no`` at which the record starts in its file.
    ``dropped`` has the quarantine columns. ``counts`` has ``record_num`` and ``dropped_num`` per
    month. ``files`` has, per ``file_id``, ``record_num`` and ``before`` (the number of preceding
    records in the same month).
    """

    records: DataFrame
    dropped: DataFrame
    counts: DataFrame
    files: DataFrame


def enumerate_shard_files(shards: Sequence[Shard]) -> list[tuple[int, Shard, str]]:
    """Return ``(file_id, shard, file)`` for every file. A file listed twice gets two IDs."""
    shard_files = ((shard, file) for shard in shards for file in shard.files)
    return [(file_id, *pair) for file_id, pair in enumerate(shard_files)]


def null_tokens(spark: SparkSession, dialect: Dialect) -> list[str]:
    """Return the dialect's null tokens plus any configured on the session."""
    return sorted(
        {*dialect.null_tokens, *spark.conf.get(EXTRA_NULL_TOKENS_KEY, "").split(",")}
    )


def read_shards(
    spark: SparkSession,
    shards: Sequence[Shard],
    scratch: ScratchDir,
    dialect: Dialect = Dialect(),
) -> ParsedShards:
    """Parse only the files of ``shards``, which must be given in input order.

    Empty lines are skipped and short lines are padded with nulls. Lines with malformed quotes or
    more fields than the shard's first line are dropped, as are all lines of a rejected shard. If
    the dialect allows quoted line breaks, a multiline record is kept or dropped as a whole.
    """
    files = broadcast_if_small(
        _build_file_table(spark, shards), len(enumerate_shard_files(shards))
    )
    scans = (
        _scan(spark, file_widths, dialect, scratch)
        for file_widths in _plan_scans(shards)
    )
    lines = reduce(DataFrame.union, map(_split_lines, scans))
    staged_df = scratch.save(_parse(lines.join(files, ["file", "width"]), dialect))
    if dialect.quoted_line_breaks:
        merged_df = merge_record_fragments(
            staged_df.filter(all_not_null("piece_of"))
        ).join(files, "file_id")
        reparsed_df = scratch.save(_parse(_split_lines(merged_df), dialect))
        staged_df = staged_df.filter(~all_not_null("piece_of")).unionByName(reparsed_df)
    blocks = scratch.save(_build_block_table(staged_df, files))

    joined_df = staged_df.join(
        broadcast_if_small(blocks, blocks.count()), ["file_id", "block"]
    )
    is_record = all_not_null("sound_no") & ~col("sound_no").eqNullSafe(col("header_no"))
    seq = (col("sound_no") + col("seq_shift")).alias("seq")
    line_no = (col("line_no") + col("line_shift")).alias("line_no")
    record_count = F.sum("record_num").alias("record_num")
    return ParsedShards(
        records=joined_df.filter(is_record).select(
            *FIELD_NAMES, "date", seq, "path", "file_id", line_no
        ),
        dropped=joined_df.filter(all_not_null("reason")).select(
            "path", "file", line_no, "line", "reason", "date"
        ),
        counts=blocks.groupBy("date").agg(
            record_count, F.sum("dropped_num").alias("dropped_num")
        ),
        files=blocks.groupBy("file_id").agg(
            F.min("before").alias("before"), record_count
        ),
    )


def _plan_scans(shards: Sequence[Shard]) -> list[dict[str, int]]:
    """Group files into scans, each mapping a file to its shard's width (field count).

    One scan is almost always enough. Lines must be numbered before any shuffle, so each scan is
    limited to as many files as can be broadcast. A part file that is also listed on its own may
    have a second width, which requires a separate scan.
    """
    scans: list[dict[str, int]] = [{}]
    for file, width in sorted(
        {(file, shard.width or 0) for _, shard, file in enumerate_shard_files(shards)}
    ):
        candidates = (
            scan
            for scan in scans
            if file not in scan and len(scan) < MAX_BROADCAST_ROWS
        )
        if (scan := next(candidates, None)) is None:
            scans.append(scan := {})
        scan[file] = width
    return scans


def _scan(
    spark: SparkSession,
    file_widths: Mapping[str, int],
    dialect: Dialect,
    scratch: ScratchDir,
) -> DataFrame:
    """Read the raw text of each record, with its file's ``width`` and a running line count."""
    paths = [escape_glob(unquote(file)) for file in file_widths]
    if dialect.quoted_line_breaks:
        lines = read_records(spark, paths, scratch)
    else:
        lines = spark.read.text(paths).select(
            col("value").alias("line"),
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("line_no"),
            lit(1).alias("line_span"),
            lit(None).cast("long").alias("piece_of"),
        )
    widths_df = create_local_table(
        spark, list(file_widths.items()), "file string, width int"
    )
    return lines.join(broadcast(widths_df), "file")


def _split_lines(lines: DataFrame) -> DataFrame:
    """Split lines into fields, flag malformed lines, and number valid lines within each task."""
    defect = nullif(
        classify_malformed_line(array_size("fields"), col("width")), lit("too_short")
    )
    is_valid = (col("line") != "") & ~all_not_null("defect")
    return (
        lines.withColumn(
            "fields", when(~all_not_null("piece_of"), split_fields(col("line")))
        ).withColumn("defect", defect)
        # monotonically_increasing_id() increments only on rows where it is evaluated.
        .withColumn("sound_no", when(is_valid, monotonically_increasing_id()))
    )


def _build_file_table(spark: SparkSession, shards: Sequence[Shard]) -> DataFrame:
    rows = [
        (
            file_id,
            file,
            shard.entry.date,
            shard.entry.path,
            shard.entry.has_header and file == shard.head,
            shard.status if shard.refused else None,
            shard.width or 0,
            shard.positions,
        )
        for file_id, shard, file in enumerate_shard_files(shards)
    ]
    schema = (
        "file_id int, file string, date string, path string, holds_header boolean, refusal string, "
        "width int, positions array<int>"
    )
    return create_local_table(spark, rows, schema)


def _parse(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Parse lines into typed columns, keeping the ``reason`` and raw text of dropped lines."""
    tokens = null_tokens(lines.sparkSession, dialect)
    # Use transform(): one expression per field generates code too large for the JIT to compile.
    selected_fields = transform("positions", lambda position: get("fields", position))
    parsed_df = lines.select(
        "file_id",
        "block",
        "line_no",
        "line_span",
        "piece_of",
        when(~all_not_null("refusal"), col("sound_no")).alias("sound_no"),
        "line",
        when(col("line") != "", coalesce("refusal", "defect")).alias("reason"),
        transform(selected_fields, lambda field: field_value(field, tokens)).alias(
            "values"
        ),
    )
    columns = {name: col("values")[index] for index, name in enumerate(FIELD_NAMES)}
    columns["is_active"] = parse_flag(columns["is_active"])
    columns["line"] = when(
        all_not_null("reason") | all_not_null("piece_of"), col("line")
    )
    return parsed_df.withColumns(columns).drop("values")


def _build_block_table(staged_df: DataFrame, files: DataFrame) -> DataFrame:
    """Compute each file block's header position, counts, and offsets.

    The offsets convert task-local counters to per-file line numbers and per-month ``seq`` values.
    """

    def sum_preceding(column: str, window: WindowSpec) -> Column:
        return F.sum(column).over(window) - col(column)

    file_window = Window.partitionBy("date", "file_id").orderBy("block")
    month_window = Window.partitionBy("date").orderBy("file_id", "block")
    has_header = col("holds_header") & (sum_preceding("sound_num", file_window) == 0)
    header_count = all_not_null("header_no").cast("long")
    return (
        staged_df.groupBy("file_id", "block")
        .agg(
            F.sum("line_span").alias("line_num"),
            count("sound_no").alias("sound_num"),
            count("reason").alias("dropped_num"),
            F.min("line_no").alias("first_line"),
            F.min("sound_no").alias("first_sound"),
        )
        .join(files.drop("refusal", "width", "positions"), "file_id")
        .repartition("date")
        .withColumn(
            "line_shift", sum_preceding("line_num", file_window) + 1 - col("first_line")
        )
        .withColumn("header_no", when(has_header, col("first_sound")))
        .withColumn("record_num", col("sound_num") - header_count)
        .withColumn("before", sum_preceding("record_num", month_window))
        .withColumn("seq_shift", col("before") + 1 - col("first_sound") - header_count)
    )

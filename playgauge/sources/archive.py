"""Validate and restore shards archived as a table of ``(path, line_no, line)`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_size, col, concat, count, lit, min_by, when

from playgauge.files import BYTE_ORDER_MARK
from playgauge.functions.csv_fields import classify_malformed_line, split_fields
from playgauge.functions.usage import all_not_null
from playgauge.plans.grouping import aggregate_by
from playgauge.plans.joins import broadcast_if_small, skew_safe_join
from playgauge.plans.scratch import ScratchDir, materialize
from playgauge.session import get_shuffle_partitions
from playgauge.sources.delivery import shard_status


def restore_shards(lines: DataFrame, scratch: ScratchDir) -> str:
    """Write archived lines to a new input directory and return its path.

    Large shards are split into multiple part files.
    """
    input_dir = scratch.new_path()
    line = col("line")
    # Readers strip a BOM at the start of a file, and any line may end up first in a part file, so
    # prepend a newline to preserve it.
    bom_safe_line = when(
        line.startswith(BYTE_ORDER_MARK), concat(lit("\n"), line)
    ).otherwise(line)
    (
        lines.repartitionByRange(
            get_shuffle_partitions(lines.sparkSession), "path", "line_no"
        )
        .sortWithinPartitions("path", "line_no")
        .select("path", bom_safe_line)
        .write.partitionBy("path")
        .text(input_dir)
    )
    return input_dir


def shard_audit(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the ``shard_status`` of every manifest entry, plus any unlisted delivered files."""
    entries = manifest.withColumn(
        "times_listed", count("*").over(Window.partitionBy("path"))
    )
    status = shard_status(col("first_line"), col("has_header"))
    return (
        entries.join(_summarize_files(lines), "path", "full")
        .select(
            "path",
            "date",
            "has_header",
            "position",
            when(all_not_null("date"), status).otherwise("unlisted").alias("status"),
            "line_num",
            col("width").alias("field_num"),
            "times_listed",
        )
        .fillna(0, ["line_num", "times_listed"])
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return lines with invalid quoting or a different field count than their file's first line."""
    field_counts = _summarize_files(lines).select(
        "path", col("width").alias("expected_num")
    )
    field_counts = materialize(field_counts, "widths")
    return (
        skew_safe_join(
            lines, broadcast_if_small(field_counts, field_counts.count()), ["path"]
        )
        .filter(col("line") != "")
        .withColumn("field_num", array_size(split_fields(col("line"))).cast("long"))
        .withColumn(
            "reason", classify_malformed_line(col("field_num"), col("expected_num"))
        )
        .filter(all_not_null("reason"))
        .select("path", "line_no", "line", "reason", "field_num", "expected_num")
    )


def _summarize_files(lines: DataFrame) -> DataFrame:
    non_empty_line_no = when(col("line") != "", col("line_no"))
    return aggregate_by(
        lines,
        ["path"],
        count(non_empty_line_no).alias("line_num"),
        min_by("line", non_empty_line_no).alias("first_line"),
    ).withColumn("width", array_size(split_fields(col("first_line"))).cast("long"))

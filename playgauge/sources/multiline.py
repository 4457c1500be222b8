"""Splittable reader for CSV files with line breaks inside quoted fields.

Spark's multiLine reader assigns each file to a single task, because a task that starts mid-file
cannot know whether it is inside quotes. This reader uses two scans instead. The first computes each
file block's effect on the quote state, and a table with one row per block propagates that state
across blocks. The second assembles lines into records within each partition. Only records that span
a block boundary are shuffled.

A quote opens a field only at the start of that field, so a stray quote affects only its own record.
An unclosed quoted field extends to the next quote and includes all lines in between.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    lag,
    left,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
)

from playgauge.functions.csv_fields import has_unclosed_quote
from playgauge.functions.usage import all_not_null
from playgauge.plans.joins import MAX_BROADCAST_ROWS, skew_safe_join
from playgauge.plans.scratch import ScratchDir

# Larger records are assumed to have an unclosed quote. Their fragments are quarantined separately.
MAX_RECORD_BYTES = 1 << 28

# Each file block has three parts, numbered in file order as ``_PARTS * offset + part``: the end of
# a record from an earlier block, the complete records, and the start of an unfinished record.
_HEAD, _BODY, _TAIL, _PARTS = range(4)
_MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"
_SCHEMA = (
    "line string, file string, block long, line_no long, line_span long, piece_of long"
)


def read_records(
    spark: SparkSession, paths: Sequence[str], scratch: ScratchDir
) -> DataFrame:
    """Read the raw text of each record into ``line``, in file order within each ``block``.

    ``line_no`` is a running count of line feeds in the block, and ``line_span`` is the number of
    lines the record occupies. A record that spans blocks is returned as several fragments for
    ``merge_record_fragments``, with ``piece_of`` identifying the record within its file. Records
    end in LF or CRLF.
    """
    # Both scans must use the same file splits, which by default depend on the live executors.
    if spark.conf.get(_MIN_PARTITION_NUM_KEY, None) is None:
        spark.conf.set(_MIN_PARTITION_NUM_KEY, spark.sparkContext.defaultParallelism)
    line = col("line")
    lines = (
        spark.read.text(list(paths), lineSep="\n")
        .select("value", "_metadata.file_path", "_metadata.file_block_start")
        .toDF("line", "file", "block")
        # Whether the line ends inside quotes when it starts outside (opens) or inside (stays).
        .withColumn("opens", line.contains('"') & has_unclosed_quote(line))
        .withColumn(
            "stays", ~line.contains('"') | has_unclosed_quote(concat(lit('"'), line))
        )
    )
    continuation_blocks = scratch.save(_find_continuation_blocks(lines))
    if continuation_blocks.count() <= MAX_BROADCAST_ROWS:
        annotated_lines = lines.join(
            broadcast(continuation_blocks), ["file", "block"], "left"
        )
    else:
        annotated_lines = (
            lines.withColumn("order", monotonically_increasing_id())
            .join(continuation_blocks, ["file", "block"], "left")
            .repartition("file", "block")
            .sortWithinPartitions("file", "block", "order")
        )
    return _strip_carriage_return(_assemble_records(annotated_lines))


def merge_record_fragments(fragments: DataFrame) -> DataFrame:
    """Merge fragments into records per ``file_id``. Each merged record forms its own block."""
    record_keys = ["file_id", "piece_of"]
    sizes = fragments.groupBy(*record_keys).agg(
        F.sum(octet_length("line")).alias("bytes")
    )
    is_oversized = col("bytes") > MAX_RECORD_BYTES
    sorted_lines = sort_array(collect_list(struct("block", "line")))["line"]
    merged_df = (
        skew_safe_join(fragments, sizes, record_keys)
        .groupBy(*record_keys, when(is_oversized, col("block")).alias("apart"))
        .agg(
            array_join(sorted_lines, "\n").alias("line"),
            F.min("block").alias("block"),
            min_by("line_no", "block").alias("line_no"),
            F.sum("line_span").alias("line_span"),
        )
        .withColumn("piece_of", when(all_not_null("apart"), col("piece_of")))
    )
    return _strip_carriage_return(merged_df.drop("apart"))


def _find_continuation_blocks(lines: DataFrame) -> DataFrame:
    """Return the blocks that start inside quotes, with the record each continues as ``piece_of``.

    A line preserves the quote state, toggles it, or resets it to a fixed value. Toggles and resets
    are transitions, numbered in ``turn``. A block's net effect is determined by its last reset and
    the number of transitions after it.
    """
    opens = col("opens")
    stays = col("stays")
    transition_id = col("turn")
    reset_id = when(opens == stays, transition_id)
    flips_since_reset = (
        max_by(opens.cast("long"), reset_id) + F.max(transition_id) - F.max(reset_id)
    )
    file_window = Window.partitionBy("file").orderBy("block")
    segment_window = Window.partitionBy("file", "stretch").orderBy("block")
    tail_id = when(~col("starts_inside") | col("closes"), col("block") * _PARTS + _TAIL)
    return (
        # monotonically_increasing_id() increments only on rows where it is evaluated.
        lines.withColumn("turn", when(opens | ~stays, monotonically_increasing_id()))
        .groupBy("file", "block")
        .agg(
            coalesce(flips_since_reset, F.count(transition_id)).alias("flips"),
            F.max(reset_id).alias("reset"),
            bool_or(~stays).alias("closes"),
        )
        .withColumn("stretch", F.count("reset").over(file_window))
        .withColumn("ends_inside", F.sum("flips").over(segment_window) % 2 == 1)
        .withColumn("starts_inside", lag("ends_inside", 1, False).over(file_window))
        .withColumn("piece_of", lag(F.max(tail_id).over(file_window)).over(file_window))
        .filter("starts_inside")
        .select("file", "block", "piece_of")
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble the lines of each block into records.

    The helpers are nested so that they are pickled by value and shipped to the executors.
    """

    def split_by_block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        key_changes = (
            pc.not_equal(batch[key][1:], batch[key][:-1]) for key in ("file", "block")
        )
        split_points = pc.indices_nonzero(pc.or_(*key_changes)).to_numpy() + 1
        return (
            batch[start:end]
            for start, end in pairwise([0, *split_points.tolist(), len(batch)])
        )

    def get_block_key(chunk: pa.RecordBatch) -> tuple:
        return tuple(chunk[key][0].as_py() for key in ("file", "block", "piece_of"))

    def compute_quote_states(
        chunk: pa.RecordBatch, starts_in_quotes: bool
    ) -> np.ndarray:
        opens, stays = (
            chunk[name].to_numpy(zero_copy_only=False) for name in ("opens", "stays")
        )
        flips = np.cumsum(opens & ~stays)
        last_reset = np.maximum.accumulate(
            np.where(opens == stays, np.arange(len(chunk)), -1)
        )
        return (
            np.where(
                last_reset < 0, starts_in_quotes, opens[last_reset] - flips[last_reset]
            )
            + flips
        ) % 2 == 1

    def assemble_block(
        file: str,
        block: int,
        open_record_id: int | None,
        chunks: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def build_batch(
            offsets: np.ndarray, part: int, record_id: int | None
        ) -> pa.RecordBatch:
            count = len(offsets) - 1
            record_lines = pa.LargeListArray.from_arrays(offsets, line_array)
            return pa.record_batch(
                {
                    "line": pc.binary_join(
                        record_lines, pa.scalar("\n", line_array.type)
                    ),
                    "file": pa.repeat(pa.scalar(file, line_array.type), count),
                    "block": pa.repeat(block * _PARTS + part, count),
                    "line_no": lines_emitted + offsets[:-1],
                    "line_span": np.diff(offsets),
                    "piece_of": pa.repeat(pa.scalar(record_id, pa.int64()), count),
                }
            )

        in_quotes, buffer, lines_emitted = open_record_id is not None, [], 0
        for chunk in chunks:
            quote_states = compute_quote_states(chunk, in_quotes)
            in_quotes = quote_states[-1]
            buffer.append(chunk["line"])
            if quote_states.all():
                continue
            line_array = pa.concat_arrays(buffer)
            offsets = np.r_[
                0, np.flatnonzero(~quote_states) + 1 + len(line_array) - len(chunk)
            ]
            if open_record_id is not None:
                yield build_batch(offsets[:2], _HEAD, open_record_id)
                offsets, open_record_id = offsets[1:], None
            yield build_batch(offsets, _BODY, None)
            buffer, lines_emitted = [
                line_array[offsets[-1] :]
            ], lines_emitted + offsets[-1]
        if in_quotes:
            line_array = pa.concat_arrays(buffer)
            yield build_batch(
                np.r_[0, len(line_array)],
                _TAIL,
                open_record_id or block * _PARTS + _TAIL,
            )

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches if len(batch) for chunk in split_by_block(batch)
        )
        for block_key, block_chunks in groupby(chunks, get_block_key):
            yield from assemble_block(*block_key, block_chunks)

    return lines.mapInArrow(assemble_partition, _SCHEMA)


def _strip_carriage_return(records: DataFrame) -> DataFrame:
    line = col("line")
    has_trailing_cr = ~all_not_null("piece_of") & line.endswith("\r")
    return records.withColumn(
        "line", when(has_trailing_cr, left(line, length(line) - 1)).otherwise(line)
    )

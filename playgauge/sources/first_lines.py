"""Read the first non-empty line or record from each of many files.

A small number of files is opened on the driver, which reads only the start of each. Otherwise the
files are read in Spark tasks, one block per task, because Spark may feed a task all of its input
even after the Python worker has stopped consuming it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from itertools import chain, islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from playgauge.files import FileSystem, escape_glob
from playgauge.functions.csv_fields import UNTERMINATED_RECORD_PATTERN
from playgauge.plans.concurrency import map_in_threads

# Up to this many files are read on the driver, which is faster than launching a Spark job.
DIRECT_FILES = 256
# Records spanning more than this many lines fall back to Spark tasks.
DIRECT_LINES = 1000
BLOCK_BYTES = 128 << 20

_Batches = Iterator[pa.RecordBatch]


def first_lines(spark: SparkSession, uris: Sequence[str]) -> dict[str, str]:
    """Map each file to its first non-empty line, if any. URIs are as in ``_metadata.file_path``."""
    if len(uris) > DIRECT_FILES:
        blocks_by_uri = _read_in_tasks(spark, uris, lambda lines: islice(lines, 1))
        return {uri: blocks[min(blocks)][0] for uri, blocks in blocks_by_uri.items()}
    paths = list(map(unquote, uris))
    lines = (
        map_in_threads(FileSystem(spark, paths[0]).first_line, paths) if paths else []
    )
    return {uri: line for uri, line in zip(uris, lines) if line}


def first_records(spark: SparkSession, uris: Sequence[str]) -> dict[str, str]:
    """Like ``first_lines``, but continue across line breaks inside quoted fields.

    Lines entirely inside a quoted field are skipped, since they do not affect the column layout.
    """

    def take_continuation_lines(lines: Iterator[str]) -> Iterator[str]:
        for line in (line for line in lines if '"' in line.replace('""', "")):
            yield line
            if not re.fullmatch(UNTERMINATED_RECORD_PATTERN, f'"{line}'):
                return

    def take_first_record(lines: Iterator[str]) -> Iterator[str]:
        for first_line in islice(lines, 1):
            yield first_line
            if re.fullmatch(UNTERMINATED_RECORD_PATTERN, first_line):
                yield from take_continuation_lines(lines)

    def read_on_driver(uri: str) -> str:
        with closing(fs.lines(unquote(uri))) as lines:
            return "\n".join(
                take_first_record(islice(filter(None, lines), DIRECT_LINES))
            )

    def filter_unterminated(file_uris: Iterable[str]) -> list[str]:
        return [
            uri
            for uri in file_uris
            if re.fullmatch(UNTERMINATED_RECORD_PATTERN, records[uri])
        ]

    records: dict[str, str] = {}
    if 0 < len(uris) <= DIRECT_FILES:
        fs = FileSystem(spark, unquote(uris[0]))
        records = dict(zip(uris, map_in_threads(read_on_driver, uris)))
        uris = filter_unterminated(records)
    blocks_by_uri = _read_in_tasks(spark, uris, take_first_record)
    records |= {
        uri: "\n".join(blocks[min(blocks)]) for uri, blocks in blocks_by_uri.items()
    }
    for uri, blocks in _read_in_tasks(
        spark, filter_unterminated(blocks_by_uri), take_continuation_lines
    ).items():
        first_offset = min(blocks_by_uri[uri])
        remaining_lines = (
            line
            for offset, lines in blocks.items()
            if offset > first_offset
            for line in lines
        )
        records[uri] = "\n".join(
            [records[uri], *take_continuation_lines(remaining_lines)]
        )
    return {uri: record for uri, record in records.items() if record}


def _read_in_tasks(
    spark: SparkSession,
    uris: Sequence[str],
    select_lines: Callable[[Iterator[str]], Iterable[str]],
) -> dict[str, dict[int, list[str]]]:
    """Apply ``select_lines`` to the non-empty lines of each file block.

    Results are keyed by URI and then by ascending block offset. Empty results are omitted.
    """

    def process_block(batches: _Batches) -> _Batches:
        for first_batch in islice(batches, 1):
            line_batches = (
                batch["value"].to_pylist() for batch in chain([first_batch], batches)
            )
            if selected := "\n".join(select_lines(chain.from_iterable(line_batches))):
                yield pa.RecordBatch.from_pylist(
                    [{**first_batch[:1].to_pylist()[0], "value": selected}]
                )

    if not uris:
        return {}
    session = spark.newSession()
    # Set the open cost to the maximum partition size so that each task reads only one block.
    session.conf.set("spark.sql.files.maxPartitionBytes", BLOCK_BYTES)
    session.conf.set("spark.sql.files.openCostInBytes", BLOCK_BYTES)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 64)
    lines = (
        session.read.text([escape_glob(unquote(uri)) for uri in uris])
        .filter(col("value") != "")
        .select("_metadata.file_block_start", "_metadata.file_path", "value")
        .withColumn("value", make_valid_utf8("value"))
    )
    blocks_by_uri: dict[str, dict[int, list[str]]] = {}
    for offset, uri, selected in sorted(
        lines.mapInArrow(process_block, lines.schema).collect()
    ):
        blocks_by_uri.setdefault(uri, {})[offset] = selected.split("\n")
    return blocks_by_uri

"""Helpers for running Python on executors over Arrow batches of text."""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import playgauge
from playgauge.files import FileSystem
from playgauge.plans.scratch import new_scratch_path

_MAX_BATCH_BYTES_CONFIG = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20
_STRETCH_CHARS = 1 << 18
_WORD_SEPARATOR_PATTERN = re.compile("[ \n]")

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors of the session.

    Also caps the Arrow batch size in bytes, unless the session already sets a limit. Several copies
    of each batch are held off-heap, and a batch of 10,000 texts can be large.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONFIG, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONFIG, _BATCH_BYTES)
    if spark.sparkContext in _shipped_contexts:
        return
    package = Path(playgauge.__file__).parent
    archive = io.BytesIO()
    # If the package is not a directory, spark-submit has already distributed it as an archive.
    if package.is_dir():
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in package.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = f"{new_scratch_path(spark, package.name)}.zip"
        FileSystem(spark, path).create(path, archive.getvalue())
        spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, so Python can decode it."""
    return make_valid_utf8(coalesce(column, lit("")))


def map_texts(
    spark: SparkSession,
    func: Callable[[str], object],
    return_type: str,
    column: str = "text",
) -> Column:
    """Apply ``func`` to each text in an Arrow UDF, creating only one Python string at a time."""
    ship_package(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (func(text.as_py()) for text in texts), arrow_type, size=len(texts)
        )

    return arrow_udf(map_batch, spark_type)(sanitize_text(column))


def iter_text_chunks(text: str) -> Iterator[str]:
    """Yield chunks split at word boundaries, so only one chunk's words are in memory at a time."""
    start = 0
    while separator := _WORD_SEPARATOR_PATTERN.search(text, start + _STRETCH_CHARS):
        yield text[start : separator.end()]
        start = separator.end()
    yield text[start:]


def map_partitions_to_rows(
    table: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition and return its rows in size-limited Arrow batches."""
    ship_package(table.sparkSession)
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in func(batches):
            rows.append(row)
            buffered_bytes += sum(map(sys.getsizeof, row))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
        # Python workers are reused across tasks, and Arrow's pool would retain the freed memory.
        pa.default_memory_pool().release_unused()

    return table.mapInArrow(map_partition, schema)


def utf8_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of non-null texts and their ``len(texts) + 1`` offsets."""
    large_binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = large_binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive offsets."""
    offsets_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def batch_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive batches of at most ``max_bytes``. An oversized text gets its own batch."""
    _, offsets = utf8_view(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield texts[start:stop]
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments of the given sizes, plus the end offset."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start, ..., start + size - 1`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])

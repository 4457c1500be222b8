"""Storage for a tokenized corpus as seekable Zstandard files, with random access by document.

A dataset directory holds the files under ``data/`` and a Parquet ``manifest/`` with one row per
file. Each document is one frame of little-endian token ids, 16-bit if the vocabulary fits and
32-bit otherwise. A final JSON index frame stores that width and the ``doc_id`` of each frame.

Each task attempt writes to unique file names and the manifest is committed last, so orphaned files
from a lost executor are never read. The directory must be on storage that PyArrow can access from
all executors, such as a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import io
import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from playgauge.files import FileSystem, escape_glob
from playgauge.llm.seekable import FrameReader, FrameWriter
from playgauge.llm.tasks import sizes_to_offsets, map_partitions_to_rows, sanitize_text
from playgauge.llm.tokens import TOKEN_ID_DTYPE, broadcast_vocabulary, worker_encoder

_FILE_SCHEMA = (
    "task int, part int, file string, first_id bigint, last_id bigint, n_docs bigint, "
    "n_tokens bigint"
)
_DOCS_PER_FILE = 1_000_000
_BUFFER_BYTES = 1 << 20


class TokenFile:
    """Reader for one file. ``doc_ids`` and ``starts`` hold each document's id and token offset."""

    def __init__(self, stream: BinaryIO) -> None:
        self._frames = FrameReader(stream)
        index = json.loads(self._frames.frame(len(self._frames.sizes) - 1))
        self._id_type = np.dtype(f"<u{index['id_bytes']}")
        self.doc_ids: list[int | None] = index["doc_ids"]
        self.starts = sizes_to_offsets(
            self._frames.sizes[:-1] // self._id_type.itemsize
        )

    def ids(self, doc_index: int) -> np.ndarray:
        """Return the token ids of the document at ``doc_index`` in ``doc_ids``."""
        return np.frombuffer(self._frames.frame(doc_index), self._id_type)


def write_token_files(
    docs_df: DataFrame,
    path: str,
    end_id: int,
    vocabulary_path: str | None = None,
    file_bytes: int = 512 << 20,
) -> None:
    """Write each row's token ids, followed by ``end_id``, to a new directory in ``doc_id`` order.

    A null or empty text is encoded as just ``end_id``. Null ids sort first, and rows with duplicate
    ids are all kept, ordered by text hash. Output rolls over to a new file at ``file_bytes``.
    """
    spark = docs_df.sparkSession
    storage = FileSystem(spark, path)
    if storage.exists(f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds token files")
    storage.make_folder(f"{path}/data")
    data_uri = storage.absolute(f"{path}/data")
    vocabulary_bc = broadcast_vocabulary(spark, vocabulary_path)

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in batches:
            encoder = worker_encoder(vocabulary_bc.value)
            id_dtype = "<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4"
            encoded = (
                ids.astype(id_dtype) for ids in encoder.encode(batch["text"], end_id)
            )
            yield from zip(batch["doc_id"].to_pylist(), encoded)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        partition_id = TaskContext.get().partitionId()
        documents = encode_documents(batches)
        fs, data_dir = _resolve_filesystem(data_uri)
        for part, first_doc in enumerate(documents):
            file_name = f"tokens-{partition_id:06}-{part:04}-{uuid.uuid4().hex}.zst"
            with fs.open_output_stream(
                f"{data_dir}/{file_name}", None, _BUFFER_BYTES
            ) as stream:
                file_stats = _write_file(
                    stream, chain([first_doc], documents), file_bytes
                )
            yield partition_id, part, file_name, *file_stats

    # The source partition id acts as a salt, spreading heavily duplicated rows over several tasks.
    sort_cols = ["doc_id", "digest", "origin"]
    sorted_df = (
        docs_df.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
        .withColumns({"digest": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    start = F.sum("n_tokens").over(Window.orderBy("task", "part")) - col("n_tokens")
    manifest_df = map_partitions_to_rows(
        sorted_df, write_partition, _FILE_SCHEMA
    ).withColumn("start", start)
    manifest_df.drop("task", "part").write.parquet(f"{path}/manifest")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read the ``doc_id``, ``start`` and ``ids`` of all documents, or only those in ``doc_ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian 32-bit
    integers. Only the frames of the requested documents are decompressed, and each is verified.
    """
    data_uri = FileSystem(spark, path).absolute(f"{path}/data")
    requested_ids = None if doc_ids is None else sorted(doc_ids)

    def contains_requested_id(first_id: int | None, last_id: int | None) -> bool:
        if requested_ids is None:
            return True
        index = 0 if first_id is None else bisect_left(requested_ids, first_id)
        return (
            last_id is not None
            and index < len(requested_ids)
            and requested_ids[index] <= last_id
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fs, data_dir = _resolve_filesystem(data_uri)
        buffer_bytes = (
            _BUFFER_BYTES if requested_ids is None else io.DEFAULT_BUFFER_SIZE
        )
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            if not contains_requested_id(entry["first_id"], entry["last_id"]):
                continue
            with fs.open_input_file(f"{data_dir}/{entry['file']}") as stream:
                token_file = TokenFile(io.BufferedReader(stream, buffer_bytes))
                for doc_index, doc_id in enumerate(token_file.doc_ids):
                    if contains_requested_id(doc_id, doc_id):
                        start = entry["start"] + int(token_file.starts[doc_index])
                        yield doc_id, start, token_file.ids(doc_index).astype(
                            TOKEN_ID_DTYPE
                        ).tobytes()

    manifest_df = spark.read.parquet(escape_glob(f"{path}/manifest"))
    repartitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return map_partitions_to_rows(
        repartitioned_df, read_partition, "doc_id bigint, start bigint, ids binary"
    )


def _write_file(
    stream: BinaryIO,
    documents: Iterable[tuple[int | None, np.ndarray]],
    file_bytes: int,
) -> tuple[int | None, int | None, int, int]:
    """Write documents until the file is full; return ``(first_id, last_id, n_docs, n_tokens)``."""
    writer = FrameWriter(stream)
    doc_ids = []
    n_tokens = 0
    for doc_id, ids in documents:
        writer.add(ids.tobytes())
        doc_ids.append(doc_id)
        n_tokens += len(ids)
        if stream.tell() >= file_bytes or len(doc_ids) == _DOCS_PER_FILE:
            break
    writer.add(json.dumps({"id_bytes": ids.itemsize, "doc_ids": doc_ids}).encode())
    writer.finish()
    return doc_ids[0], doc_ids[-1], len(doc_ids), n_tokens


def _resolve_filesystem(hadoop_path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, rest = hadoop_path.partition(":")
    scheme = "s3" if scheme == "s3a" else scheme
    return pyarrow.fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")

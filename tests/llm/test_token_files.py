"""Round-trip tests for token files. Some tests corrupt the files deliberately."""

import io
import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException

from playgauge.llm import queries
from playgauge.llm.seekable import DamagedFileError, FrameReader, FrameWriter
from playgauge.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.support import (
    id_bytes,
    reference_token_ids,
    edge_case_texts,
    generate_prose,
    read_rows,
    texts_table,
)
from tests.support import assert_same_rows

FRAMES = [b"first", b"", np.random.default_rng(0).bytes(300_000), b"last" * 1000]


def build_seekable_file():
    stream = io.BytesIO()
    writer = FrameWriter(stream)
    for frame in FRAMES:
        writer.add(frame)
    writer.finish()
    return bytearray(stream.getvalue())


def assert_ordered_by_id(rows, sizes):
    by_offset = sorted(zip(rows, sizes), key=lambda pair: pair[0].start)
    assert [row.start for row, _ in by_offset] == [
        0,
        *accumulate(size for _, size in by_offset),
    ][:-1]
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row, _ in by_offset]
    assert sort_keys == sorted(sort_keys)


def test_frames_support_random_access_and_standard_decoders():
    reader = FrameReader(io.BytesIO(build_seekable_file()))
    assert [reader.frame(index) for index in (3, 2, 1, 0)] == FRAMES[::-1]
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        build_seekable_file(), read_across_frames=True
    )
    assert zstd_reader.read() == b"".join(FRAMES)


def test_bit_flip_corrupts_only_one_frame():
    content = build_seekable_file()
    content[1000] ^= 1
    reader = FrameReader(io.BytesIO(content))
    assert reader.frame(3) == FRAMES[3]
    with pytest.raises(DamagedFileError, match="checksum"):
        reader.frame(2)


@pytest.mark.parametrize(
    "part", [slice(0), slice(-1), slice(1, None), slice(-20, None)]
)
def test_truncated_file_is_rejected(part):
    with pytest.raises(DamagedFileError):
        FrameReader(io.BytesIO(build_seekable_file()[part]))


def test_token_file_contents_match_reference_tokenizer(spark, corpus):
    rows = queries.token_file_contents(spark, corpus).collect()
    texts = read_rows(corpus, "documents", "doc_id", "text")
    encoded = [(doc_id, reference_token_ids(text, 2)) for doc_id, text in texts]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in rows],
        [(doc_id, len(ids), zlib.crc32(id_bytes(ids))) for doc_id, ids in encoded],
    )
    assert_ordered_by_id(rows, [row.n_tokens for row in rows])


def test_multi_file_round_trip_with_32_bit_ids_ignores_orphaned_files(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    texts = edge_case_texts() + [
        (doc_id, generate_prose(doc_id)) for doc_id in range(160, 100, -1)
    ]
    output_dir = tmp_path / "to kens [1] 100%"
    write_token_files(
        texts_table(spark, texts), str(output_dir), end_id=70_000, file_bytes=2000
    )
    files = sorted((output_dir / "data").iterdir())
    assert len(files) > 8
    (output_dir / "data" / "tokens-000000-0000-lost.zst").write_bytes(
        files[0].read_bytes()[:50]
    )

    rows = read_token_files(spark, str(output_dir)).collect()

    expected = [
        (doc_id, id_bytes(reference_token_ids(text, 70_000))) for doc_id, text in texts
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in rows], expected)
    assert_ordered_by_id(rows, [len(row.ids) // 4 for row in rows])
    requested_ids = {8, 130, 99, 160}
    assert_same_rows(
        read_token_files(spark, str(output_dir), requested_ids),
        [row for row in rows if row.doc_id in requested_ids],
    )
    with pytest.raises(FileExistsError):
        write_token_files(texts_table(spark, texts), str(output_dir), end_id=0)


def test_only_requested_documents_are_decompressed(spark, tmp_path):
    write_token_files(
        texts_table(spark, [(1, generate_prose(1)), (2, generate_prose(2))]),
        str(tmp_path),
        end_id=2,
    )
    (file,) = (tmp_path / "data").iterdir()
    content = bytearray(file.read_bytes())
    content[40] ^= 1
    file.write_bytes(content)

    assert TokenFile(io.BytesIO(content)).ids(1).tolist() == reference_token_ids(
        generate_prose(2), 2
    )
    assert read_token_files(spark, str(tmp_path), [2]).count() == 1
    with pytest.raises(PythonException, match="DamagedFileError"):
        read_token_files(spark, str(tmp_path)).collect()

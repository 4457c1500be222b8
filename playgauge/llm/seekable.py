"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table is stored in a skippable frame, so any ``zstd`` tool can decompress the whole file.
Each entry holds a frame's compressed size, its decompressed size and the low 32 bits of the XXH64
of its content.
"""

from __future__ import annotations

import os
import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from playgauge.llm.tasks import sizes_to_offsets

# Seek table layout and magic numbers, as defined by the format specification.
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80


class DamagedFileError(OSError):
    """Raised when a seek table or frame is corrupt."""


class FrameWriter:
    """Writes compressed frames to a stream. Call ``finish`` to complete the file."""

    def __init__(self, stream: BinaryIO, level: int = 1) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()

    def add(self, content: bytes) -> None:
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries += _ENTRY.pack(len(frame), len(content), _checksum(content))

    def finish(self) -> None:
        footer = _FOOTER.pack(
            len(self._entries) // _ENTRY.size, _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        seek_table = self._entries + footer
        self._stream.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)


class FrameReader:
    """Reads individual frames from a seekable stream. ``sizes`` holds their decompressed sizes."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        entries_end = stream.seek(0, os.SEEK_END) - _FOOTER.size
        num_frames, flags, magic = _FOOTER.unpack(self._read(entries_end, _FOOTER.size))
        if (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC):
            raise DamagedFileError(
                "the file does not end in a seek table with checksums"
            )
        entries_start = entries_end - num_frames * _ENTRY.size
        entries = np.frombuffer(
            self._read(entries_start, entries_end - entries_start), "<u4"
        ).reshape(num_frames, 3)
        compressed_sizes, self.sizes, self._checksums = entries.T
        self._bounds = sizes_to_offsets(compressed_sizes)
        if self._bounds[-1] != entries_start - _HEADER.size:
            raise DamagedFileError("the seek table does not match the size of the file")

    def frame(self, index: int) -> bytes:
        """Decompress only the frame at ``index``, verify its checksum and return its content."""
        start, stop = self._bounds[index : index + 2].tolist()
        try:
            content = self._decompressor.decompress(self._read(start, stop - start))
        except zstandard.ZstdError as error:
            raise DamagedFileError(f"frame {index} cannot be decompressed") from error
        if _checksum(content) != self._checksums[index]:
            raise DamagedFileError(f"frame {index} fails its checksum")
        return content

    def _read(self, start: int, size: int) -> bytes:
        if start < 0:
            raise DamagedFileError("the file is too short for its seek table")
        self._stream.seek(start)
        return self._stream.read(size)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF

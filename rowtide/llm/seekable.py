"""The Zstandard seekable format: independent frames followed by a table of sizes and checksums.

The seek table is stored in a skippable frame, so any Zstandard decoder can read the file in order.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

from rowtide.llm.batches import lengths_to_offsets

# Constants and layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER = struct.Struct("<II")
_ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_FOOTER = struct.Struct("<IBI")


class CorruptFileError(ValueError):
    """Raised when a file's seek table or one of its frames is corrupt."""


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    def __init__(self, file: BinaryIO, level: int):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []

    def add_frame(self, content: bytes) -> None:
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))

    def finish(self) -> None:
        table = np.array(self._entries, _ENTRY).tobytes()
        table += _FOOTER.pack(len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
        self._file.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(table)) + table)


class SeekableReader:
    """Reads byte ranges of the content, decompressing only the frames that overlap them."""

    def __init__(self, file: BinaryIO):
        self._file = file
        size = file.seek(0, 2)
        count, flags, magic = _FOOTER.unpack(
            self._stored(size - _FOOTER.size, _FOOTER.size)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise CorruptFileError("the file does not end in a seek table")
        table_start = size - _FOOTER.size - count * _ENTRY.itemsize
        self._entries = np.frombuffer(
            self._stored(table_start, count * _ENTRY.itemsize), _ENTRY
        )
        self._stored_offsets = lengths_to_offsets(
            self._entries["stored"].astype(np.int64)
        )
        if self._stored_offsets[-1] + _HEADER.size != table_start:
            raise CorruptFileError("the seek table does not match the file's size")
        self._offsets = lengths_to_offsets(self._entries["size"].astype(np.int64))
        self._latest: tuple[int, bytes] = -1, b""
        self.n_frames, self.frames_read = count, 0

    def _stored(self, start: int, size: int) -> bytes:
        if start < 0:
            raise CorruptFileError("the file is too short for its seek table")
        self._file.seek(start)
        return self._file.read(size)

    def frame(self, index: int) -> bytes:
        if index != self._latest[0]:
            compressed_size, size, checksum = self._entries[index].tolist()
            frame = self._stored(int(self._stored_offsets[index]), compressed_size)
            try:
                content = (
                    zstandard.ZstdDecompressor().stream_reader(frame).read(size + 1)
                )
            except zstandard.ZstdError as error:
                raise CorruptFileError(
                    f"frame {index} cannot be decompressed"
                ) from error
            if (len(content), _checksum(content)) != (size, checksum):
                raise CorruptFileError(f"frame {index} fails its checksum")
            self._latest = index, content
            self.frames_read += 1
        return self._latest[1]

    def read(self, start: int, end: int) -> bytes:
        parts = []
        while start < end:
            index = int(self._offsets.searchsorted(start, "right")) - 1
            frame_start = int(self._offsets[index])
            parts.append(self.frame(index)[start - frame_start : end - frame_start])
            start += len(parts[-1])
        return b"".join(parts)

"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table.

The seek table is stored in a skippable frame, so any Zstandard decoder can read the file as a regular stream.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

# Magic numbers and layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_WITH_CHECKSUMS = 0x80
_HEADER = struct.Struct("<II")  # magic, size of the entries and the footer
_ENTRY = struct.Struct("<III")  # compressed size, decompressed size, checksum
_FOOTER = struct.Struct("<IBI")  # number of frames, flags, magic


def _checksum(data: bytes) -> int:
    return xxh64_intdigest(data) & 0xFFFFFFFF


class SeekableWriter:
    """Groups records into frames of at most ``frame_bytes``. A larger record gets its own frame."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int) -> None:
        self._sink = sink
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor()
        self._open_frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        if len(self._open_frame) + len(record) > self._frame_bytes:
            self._close_frame()
        self._open_frame += record
        return len(self._entries), len(self._open_frame) - len(record)

    def finish(self) -> None:
        self._close_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), _WITH_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._sink.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)

    def _close_frame(self) -> None:
        if self._open_frame:
            frame = self._compressor.compress(self._open_frame)
            self._sink.write(frame)
            self._entries.append(
                _ENTRY.pack(
                    len(frame), len(self._open_frame), _checksum(self._open_frame)
                )
            )
            self._open_frame.clear()


class SeekableReader:
    """Provides random access to the individual frames of a seekable file."""

    def __init__(self, source: pa.NativeFile) -> None:
        footer_offset = source.size() - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(
            source.read_at(_FOOTER.size, footer_offset)
        )
        if (flags, magic) != (_WITH_CHECKSUMS, _SEEKABLE_MAGIC):
            raise ValueError("the file does not end in a seek table with checksums")
        table_bytes = n_frames * _ENTRY.size
        self._source = source
        self._entries = list(
            _ENTRY.iter_unpack(source.read_at(table_bytes, footer_offset - table_bytes))
        )
        self._starts = list(
            accumulate((size for size, _, _ in self._entries), initial=0)
        )
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, index: int) -> bytes:
        compressed_size, decompressed_size, checksum = self._entries[index]
        data = self._decompressor.decompress(
            self._source.read_at(compressed_size, self._starts[index]),
            decompressed_size,
        )
        if _checksum(data) != checksum:
            raise ValueError(f"frame {index} does not match its checksum")
        return data

"""The Zstandard seekable format: independent frames, followed by a seek table of sizes and checksums.

The seek table is stored in a skippable frame, so any Zstandard decoder can still read the file sequentially.
"""

import io
import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from starload.llm.arrays import lengths_to_offsets

# Magic numbers, checksum flag and struct layouts defined by the format.
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"
_HEADER_SIZE, _ENTRY_SIZE, _FOOTER_SIZE = map(
    struct.calcsize, (_HEADER, _ENTRY, _FOOTER)
)


class CorruptFileError(ValueError):
    """Raised when the seek table is missing or invalid, or a frame doesn't match it."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends frames to a stream. Call ``finish`` to make the file seekable."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()

    def add(self, content: bytes) -> None:
        """Compress ``content`` and write it as one frame."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )

    def finish(self) -> None:
        """Write the seek table."""
        num_frames = len(self._entries) // _ENTRY_SIZE
        table = self._entries + struct.pack(
            _FOOTER, num_frames, _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._stream.write(struct.pack(_HEADER, _TABLE_MAGIC, len(table)) + table)


class FrameReader:
    """Reads individual frames from a seekable file. ``sizes`` holds each frame's decompressed size."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, self.sizes, self._checksums = self._seek_table().T
        self._offsets = lengths_to_offsets(compressed_sizes)

    def frame(self, index: int) -> bytes:
        """Return one frame's decompressed content after verifying its checksum. No other frame is read."""
        compressed = self._read(
            int(self._offsets[index]), int(self._offsets[index + 1])
        )
        try:
            if zstandard.frame_content_size(compressed) != self.sizes[index]:
                raise CorruptFileError(f"frame {index} has the wrong size")
            content = self._decompressor.decompress(compressed)
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {index} cannot be decompressed") from error
        if _checksum(content) != self._checksums[index]:
            raise CorruptFileError(f"frame {index} has the wrong checksum")
        return content

    def _seek_table(self) -> np.ndarray:
        end = self._stream.seek(0, io.SEEK_END)
        num_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(end - _FOOTER_SIZE, end)
        )
        if magic != _FOOTER_MAGIC or not flags & _CHECKSUM_FLAG:
            raise CorruptFileError(
                "the file doesn't end in a seek table with checksums"
            )
        table_size = num_frames * _ENTRY_SIZE + _FOOTER_SIZE
        table = self._read(end - table_size - _HEADER_SIZE, end)
        if struct.unpack_from(_HEADER, table) != (_TABLE_MAGIC, table_size):
            raise CorruptFileError("the seek table has the wrong header")
        return (
            np.frombuffer(table, "<u4", 3 * num_frames, _HEADER_SIZE)
            .reshape(-1, 3)
            .astype(np.int64)
        )

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptFileError("the file is too short")
        self._stream.seek(start)
        return self._stream.read(end - start)

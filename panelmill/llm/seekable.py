"""The Zstandard seekable format: independent frames, followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# The format's magic numbers, and the flag indicating that each entry includes a checksum.
_SKIPPABLE_FRAME_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_HEADER_FORMAT = "<II"  # magic number, payload size
_ENTRY_FORMAT = "<III"  # compressed size, decompressed size, checksum
_FOOTER_FORMAT = "<IBI"  # number of frames, flags, magic number


class CorruptArchiveError(ValueError):
    """Raised when a file's contents do not match its seek table, checksums or digests."""


class SeekableWriter:
    """Writes frames to a stream; :meth:`finish` appends the seek table."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[bytes] = []
        self.size = 0

    def write_frame(self, content: bytes) -> int:
        """Write ``content`` as an independently compressed frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self.size += len(frame)
        self._entries.append(
            struct.pack(_ENTRY_FORMAT, len(frame), len(content), _checksum(content))
        )
        return len(self._entries) - 1

    def finish(self) -> None:
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        table = b"".join(self._entries) + footer
        self._stream.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_FRAME_MAGIC, len(table)) + table
        )


class SeekableReader:
    """Reads individual frames from a file of ``size`` bytes written by :class:`SeekableWriter`."""

    def __init__(self, stream: BinaryIO, size: int):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = size - struct.calcsize(_FOOTER_FORMAT)
        n_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, self._read(table_end, size - table_end)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC):
            raise CorruptArchiveError(
                "The file does not end in a seek table with checksums"
            )
        table_size = n_frames * struct.calcsize(_ENTRY_FORMAT)
        table = self._read(table_end - table_size, table_size)
        self._entries = list(struct.iter_unpack(_ENTRY_FORMAT, table))
        self._starts = [0, *accumulate(entry[0] for entry in self._entries)]

    def __len__(self) -> int:
        return len(self._entries)

    def read_frame(self, index: int) -> bytes:
        compressed_size, size, checksum = self._entries[index]
        frame = self._read(self._starts[index], compressed_size)
        try:
            content = self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptArchiveError(
                f"Frame {index} cannot be decompressed"
            ) from error
        if (len(content), _checksum(content)) != (size, checksum):
            raise CorruptArchiveError(f"Frame {index} does not match its checksum")
        return content

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptArchiveError("The file is too short for its seek table")
        self._stream.seek(offset)
        return self._stream.read(size)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF

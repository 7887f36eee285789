"""Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

Any Zstandard tool can decompress the whole file. The seek table allows random access by frame.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from sensorlake.llm.arrays import counts_to_offsets

# Magic numbers and layouts defined by the format. All numbers are little-endian.
METADATA_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
SKIPPABLE_HEADER_FORMAT = "<II"  # magic, content size
ENTRY_FORMAT = "<III"  # compressed size, decompressed size, checksum
FOOTER_FORMAT = "<IBI"  # number of frames, flags, magic


class CorruptFileError(OSError):
    """Raised when a file is truncated or fails checksum validation."""


def checksum(content: bytes) -> int:
    """Return the low 32 bits of the XXH64 hash."""
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends frames to a stream. The file is complete once `finish` has been called."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> None:
        """Compress `content` and write it as an independent frame."""
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write `metadata` as a skippable frame, followed by the seek table."""
        self._write(
            _pack_skippable_frame(
                METADATA_MAGIC, metadata + checksum(metadata).to_bytes(4, "little")
            ),
            b"",
        )
        footer = struct.pack(
            FOOTER_FORMAT, len(self._entries), HAS_CHECKSUMS, FOOTER_MAGIC
        )
        self._stream.write(
            _pack_skippable_frame(SEEK_TABLE_MAGIC, b"".join(self._entries) + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append(
            struct.pack(ENTRY_FORMAT, len(frame), len(content), checksum(content))
        )


class FrameReader:
    """Reads individual frames written by `FrameWriter`. `sizes` holds their decompressed sizes."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.seek(0, 2) - struct.calcsize(FOOTER_FORMAT)
        n_frames, *flags_and_magic = struct.unpack(
            FOOTER_FORMAT, self._bytes(footer_offset, struct.calcsize(FOOTER_FORMAT))
        )
        if flags_and_magic != [HAS_CHECKSUMS, FOOTER_MAGIC]:
            raise CorruptFileError("The file does not end in a seek table")
        table_size = n_frames * struct.calcsize(ENTRY_FORMAT)
        seek_table = np.frombuffer(
            self._bytes(footer_offset - table_size, table_size), "<u4"
        )
        compressed_sizes, sizes, self._checksums = seek_table.reshape(-1, 3).T.astype(
            np.int64
        )
        self._bounds = counts_to_offsets(compressed_sizes).tolist()
        self.sizes = sizes[:-1]

    def note(self) -> bytes:
        """Return the metadata written by `FrameWriter.finish`, verifying its checksum."""
        payload = self._stored(len(self.sizes))[
            struct.calcsize(SKIPPABLE_HEADER_FORMAT) :
        ]
        if checksum(payload[:-4]) != int.from_bytes(payload[-4:], "little"):
            raise CorruptFileError("The note does not match its checksum")
        return payload[:-4]

    def frame(self, index: int) -> bytes:
        """Decompress one frame and verify its checksum, without reading any other frame."""
        try:
            content = self._decompressor.decompress(self._stored(index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"Frame {index} cannot be decompressed") from error
        if checksum(content) != self._checksums[index]:
            raise CorruptFileError(f"Frame {index} does not match its checksum")
        return content

    def _stored(self, index: int) -> bytes:
        return self._bytes(
            self._bounds[index], self._bounds[index + 1] - self._bounds[index]
        )

    def _bytes(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("The file is too short to hold its seek table")
        self._file.seek(offset)
        return self._file.read(size)


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(SKIPPABLE_HEADER_FORMAT, magic, len(content)) + content

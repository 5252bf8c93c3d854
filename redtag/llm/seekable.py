"""Reader and writer for the Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so standard Zstandard tools can still decompress the file.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard

from redtag.errors import InvalidInputError
from redtag.llm.arrays import lengths_to_offsets

# Magic numbers and little-endian layouts from the format's specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_FRAME_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


class SeekableWriter:
    """Writes records in frames of about ``frame_bytes`` uncompressed bytes. A record never spans two frames."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []
        self._open_frame = bytearray()
        self.stored_bytes = 0

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the uncompressed frame."""
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Flush the last frame and write the seek table."""
        if self._open_frame:
            self._end_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._file.write(
            _FRAME_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._open_frame)
        self._file.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(self._open_frame)))
        self.stored_bytes += len(frame)
        self._open_frame.clear()


class SeekableReader:
    """Provides random access to frames using the seek table at the end of the file."""

    def __init__(self, file: BinaryIO, size: int):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        n_frames, flags, magic = _FOOTER.unpack(self._read(size - _FOOTER.size, size))
        if magic != _SEEKABLE_MAGIC:
            raise InvalidInputError("The bundle does not end in a seek table.")
        n_fields = 3 if flags & _HAS_CHECKSUMS else 2
        seek_table = self._read(
            size - _FOOTER.size - 4 * n_fields * n_frames, size - _FOOTER.size
        )
        self._frame_offsets = lengths_to_offsets(
            np.frombuffer(seek_table, "<u4")[::n_fields]
        ).tolist()

    def frame(self, index: int) -> bytes:
        """Decompress the frame at ``index`` and verify its checksum."""
        return self._decompressor.decompress(
            self._read(*self._frame_offsets[index : index + 2])
        )

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise InvalidInputError("The bundle is cut short.")
        self._file.seek(start)
        return self._file.read(end - start)

"""The seekable Zstandard format: independent frames, followed by a skippable frame that lists their sizes.

Any Zstandard decoder can decompress the whole file. The seek table also allows random access to individual frames.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard

from winnowry.llm.batches import lengths_to_offsets

# Magic numbers at the start of the seek table's frame and at the end of its footer.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

# An entry holds a frame's compressed and uncompressed sizes. The footer holds the frame count, flags and magic number.
_ENTRY, _ENTRY_BYTES = "<II", 8
_FOOTER, _FOOTER_BYTES = "<IBI", 9


class BundleWriter:
    """Groups records into frames of about ``frame_bytes``. A record never spans two frames."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int):
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the uncompressed frame."""
        position = len(self._entries), len(self._frame)
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        return position

    def finish(self) -> None:
        """Flush the last frame and append the seek table."""
        if self._frame:
            self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._sink.write(
            struct.pack("<II", SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._sink.write(compressed)
        self._entries.append(struct.pack(_ENTRY, len(compressed), len(self._frame)))
        self._frame.clear()


class BundleReader:
    """Reads individual frames using the seek table at the end of a file."""

    def __init__(self, source: pa.NativeFile):
        footer_offset = source.size() - _FOOTER_BYTES
        num_frames, flags, magic = struct.unpack(
            _FOOTER, source.read_at(_FOOTER_BYTES, footer_offset)
        )
        if magic != SEEKABLE_MAGIC or flags:
            raise OSError("the bundle does not end in a plain seek table")
        entries = source.read_at(
            num_frames * _ENTRY_BYTES, footer_offset - num_frames * _ENTRY_BYTES
        )
        self._bounds = lengths_to_offsets(np.frombuffer(entries, "<u4")[::2])
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, frame_index: int) -> bytes:
        start, end = self._bounds[frame_index : frame_index + 2]
        return self._decompressor.decompress(self._source.read_at(end - start, start))

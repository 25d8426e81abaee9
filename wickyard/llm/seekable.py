"""Read and write token files in the Zstandard seekable format, with one frame per document.

    frame of document 1 ... frame of document n | document index | seek table

The index and seek table are skippable frames, so any Zstandard tool decompresses the file to raw token ids.
The seek table stores each frame's compressed and decompressed sizes and the low 32 bits of its content's XXH64.
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from wickyard.llm.batches import lengths_to_offsets

# Magic numbers and layouts of the Zstandard seekable format.
_SEEK_TABLE_FRAME_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_FRAME_HEADER = "<II"
_FOOTER = "<IBI"
_SEEK_ENTRY = np.dtype([("stored", "<u4"), ("content", "<u4"), ("checksum", "<u4")])

# The index stores the token id width in bytes, followed by one entry per document.
_INDEX_FRAME_MAGIC = 0x184D2A50
_INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?")])

_READ_BYTES = 4 << 20


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


class TokenFileWriter:
    """Appends documents to an open stream; `finish` writes the index and the seek table."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 1):
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        content = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write_frame(self._compressor.compress(content), content)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        index_entries = np.array(
            [(doc_id or 0, doc_id is None) for doc_id in self.doc_ids], _INDEX_ENTRY
        )
        index = bytes([self._id_bytes]) + index_entries.tobytes()
        self._write_frame(
            _pack_skippable_frame(
                _INDEX_FRAME_MAGIC, index + xxhash.xxh64_digest(index)
            ),
            b"",
        )
        footer = struct.pack(
            _FOOTER, len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        self._stream.write(
            _pack_skippable_frame(
                _SEEK_TABLE_FRAME_MAGIC,
                np.array(self._entries, _SEEK_ENTRY).tobytes() + footer,
            )
        )

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))


class TokenFileReader:
    """Loads the seek table and document index on opening, then reads frames on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_size = struct.calcsize(_FOOTER)
        header_size = struct.calcsize(_FRAME_HEADER)
        table_end = file.size() - footer_size
        n_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(table_end, file.size())
        )
        if magic != _SEEKABLE_MAGIC or flags != _CHECKSUM_FLAG or not n_frames:
            raise CorruptFileError("The file does not end in a seek table.")
        self._entries = np.frombuffer(
            self._read(table_end - n_frames * _SEEK_ENTRY.itemsize, table_end),
            _SEEK_ENTRY,
        )
        self._offsets = lengths_to_offsets(self._entries["stored"])
        index = self._read(self._offsets[-2] + header_size, self._offsets[-1])
        if xxhash.xxh64_digest(index[:-8]) != index[-8:]:
            raise CorruptFileError("The document index does not match its checksum.")
        self._id_type = np.dtype(f"<u{index[0]}")
        index_entries = np.frombuffer(index[1:-8], _INDEX_ENTRY)
        self.doc_ids = pa.array(
            index_entries["doc_id"].copy(), mask=index_entries["is_null"].copy()
        )
        self.token_bounds = lengths_to_offsets(
            self._entries["content"][:-1] // self._id_type.itemsize
        )

    def read(self, doc_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the token ids for each of `doc_indices`, which must be ascending. Adjacent frames are read together."""
        is_boundary = (np.diff(doc_indices) != 1) | (
            np.diff(self._offsets[doc_indices] // _READ_BYTES) != 0
        )
        for run in filter(len, np.split(doc_indices, np.flatnonzero(is_boundary) + 1)):
            offsets = self._offsets[run[0] : run[-1] + 2]
            compressed = self._read(offsets[0], offsets[-1])
            decompressor = zstandard.ZstdDecompressor()
            for frame_index, start, end in zip(
                run, offsets - offsets[0], offsets[1:] - offsets[0]
            ):
                try:
                    content = decompressor.decompress(compressed[start:end])
                except zstandard.ZstdError as error:
                    raise CorruptFileError(
                        f"Frame {frame_index} cannot be decompressed."
                    ) from error
                if (len(content), _checksum(content)) != self._entries[
                    frame_index
                ].item()[1:]:
                    raise CorruptFileError(
                        f"Frame {frame_index} does not match its checksum."
                    )
                yield np.frombuffer(content, self._id_type)

    def _read(self, start: int, end: int) -> bytes:
        if not 0 <= start <= end <= self._file.size():
            raise CorruptFileError("The file is shorter than its seek table says.")
        return self._file.read_at(int(end - start), int(start))


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_FRAME_HEADER, magic, len(payload)) + payload


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF

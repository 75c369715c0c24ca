"""Read and write token files in the Zstandard seekable format.

A file contains one independent frame per document, a skippable frame with the document IDs, and a
seek table with each frame's sizes and checksum. Any Zstandard tool can decompress the file to a raw
stream of token IDs.
"""

from collections.abc import Iterable
from struct import calcsize, iter_unpack, pack, unpack
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from heliolog.llm.batches import sizes_to_offsets

# Magic numbers and struct layouts defined by the seekable format specification.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER_FORMAT = "<II"
_SEEK_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"

# Custom skippable frame: the token ID width in bytes, then a (has_id, doc_id) entry per document.
_DOCUMENTS_MAGIC = 0x184D2A50
_DOCUMENT_ENTRY_FORMAT = "<?q"


class CorruptFileError(OSError):
    """Raised when a token file is truncated or corrupted."""


def write_frames(
    file: BinaryIO,
    documents: Iterable[tuple[int | None, np.ndarray]],
    id_bytes: int,
    level: int,
) -> None:
    """Write each document's ID and token IDs, buffering only 21 bytes per document in memory."""
    compressor = zstandard.ZstdCompressor(level=level)
    seek_table = bytearray()
    doc_index = bytearray([id_bytes])
    for doc_id, token_ids in documents:
        uncompressed = token_ids.astype(f"<u{id_bytes}").tobytes()
        frame = compressor.compress(uncompressed)
        file.write(frame)
        seek_table += pack(
            _SEEK_ENTRY_FORMAT, len(frame), len(uncompressed), _checksum(uncompressed)
        )
        doc_index += pack(_DOCUMENT_ENTRY_FORMAT, doc_id is not None, doc_id or 0)
    compressed_index = zstandard.ZstdCompressor(write_checksum=True).compress(doc_index)
    frame = _build_skippable_frame(_DOCUMENTS_MAGIC, compressed_index)
    seek_table += pack(_SEEK_ENTRY_FORMAT, len(frame), 0, _checksum(b""))
    footer = pack(
        _FOOTER_FORMAT,
        len(seek_table) // calcsize(_SEEK_ENTRY_FORMAT),
        _CHECKSUM_FLAG,
        _FOOTER_MAGIC,
    )
    file.write(
        frame + _build_skippable_frame(_SEEK_TABLE_MAGIC, bytes(seek_table) + footer)
    )


class FrameReader:
    """Random-access reader for a seekable token file. `doc_ids` lists its documents in file order."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, uncompressed_sizes, self._checksums = (
            self._read_seek_table().T
        )
        self._offsets = sizes_to_offsets(compressed_sizes)
        last_frame = self._frame(len(compressed_sizes) - 1)
        doc_index = self._decompress(last_frame[calcsize(_SKIPPABLE_HEADER_FORMAT) :])
        self._id_bytes = doc_index[0]
        self.doc_ids = [
            doc_id if has_id else None
            for has_id, doc_id in iter_unpack(_DOCUMENT_ENTRY_FORMAT, doc_index[1:])
        ]
        self.token_offsets = sizes_to_offsets(uncompressed_sizes[:-1]) // self._id_bytes

    def token_ids(self, frame_index: int) -> np.ndarray:
        """Decompress the frame at `frame_index`, verify its checksum and return its token IDs."""
        uncompressed = self._decompress(self._frame(frame_index))
        if _checksum(uncompressed) != self._checksums[frame_index]:
            raise CorruptFileError(
                f"The checksum of document {self.doc_ids[frame_index]} does not match."
            )
        return np.frombuffer(uncompressed, f"<u{self._id_bytes}")

    def _read_seek_table(self) -> np.ndarray:
        footer_offset = self._file.seek(0, 2) - calcsize(_FOOTER_FORMAT)
        if footer_offset >= 0:
            n_frames, flags, magic = unpack(
                _FOOTER_FORMAT, self._read(footer_offset, calcsize(_FOOTER_FORMAT))
            )
            size = n_frames * calcsize(_SEEK_ENTRY_FORMAT)
            if (flags, magic) == (
                _CHECKSUM_FLAG,
                _FOOTER_MAGIC,
            ) and 0 < size <= footer_offset:
                return np.frombuffer(
                    self._read(footer_offset - size, size), "<u4"
                ).reshape(-1, 3)
        raise CorruptFileError("The file does not end in a seek table.")

    def _frame(self, frame_index: int) -> bytes:
        start, stop = self._offsets[frame_index : frame_index + 2].tolist()
        return self._read(start, stop - start)

    def _read(self, start: int, size: int) -> bytes:
        self._file.seek(start)
        return self._file.read(size)

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"A frame cannot be decompressed: {error}"
            ) from error


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return pack(_SKIPPABLE_HEADER_FORMAT, magic, len(payload)) + payload

"""A bit-packed file format for token ids, using the minimum bit width for the vocabulary.

All numbers are little-endian. File layout, in order::

    blocks        block_ids ids per block; id i of a block starts at bit offset i * bits
    block table   int64 byte offset of each block, plus the end offset; uint32 CRC-32 of each block
    documents     int64 document ids, ascending; int64 token offset of each, plus the token count
    trailer       bits, block_ids, number of blocks, number of documents, magic
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa

from sparkmart.llm.arrays import lengths_to_offsets

_MAGIC = b"TOKBITS1"
_TRAILER = "<IIQQ8s"
# A group of eight ids is byte-aligned at any bit width, so each of the eight lanes has a fixed shift.
_LANES = 8
_WORD_BYTES = 8


def bits_for(largest_id: int) -> int:
    return max(largest_id.bit_length(), 1)


def _allocate_lanes(
    count: int, bits: int
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.uint64]]]:
    """Return a zeroed buffer for ``count`` ids (8 per row) and each lane's 64-bit view and shift."""
    buffer = np.zeros((-(-count // _LANES), bits + _WORD_BYTES), np.uint8)
    lane_offsets = (divmod(lane * bits, 8) for lane in range(_LANES))
    return buffer[:, :bits], [
        (
            buffer[:, byte_offset : byte_offset + _WORD_BYTES].view("<u8")[:, 0],
            np.uint64(shift),
        )
        for byte_offset, shift in lane_offsets
    ]


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ``ids`` into ``bits`` bits each, zero-padding to a multiple of eight ids."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 1 << bits:
        raise ValueError(f"an id does not fit in {bits} bits")
    packed, lanes = _allocate_lanes(len(ids), bits)
    for lane, (words, shift) in enumerate(lanes):
        lane_ids = ids[lane::_LANES].astype(np.uint64)
        words[: len(lane_ids)] |= lane_ids << shift
    return packed.tobytes()


def unpack(data: bytes, bits: int) -> np.ndarray:
    """Decode the ids encoded by ``pack``, including any zero padding."""
    ids = np.empty(len(data) // bits * _LANES, "<u4")
    packed, lanes = _allocate_lanes(len(ids), bits)
    packed[:] = np.frombuffer(data, np.uint8).reshape(-1, bits)
    for lane, (words, shift) in enumerate(lanes):
        ids[lane::_LANES] = (words >> shift) & np.uint64((1 << bits) - 1)
    return ids


class PackedWriter:
    """Appends documents to a stream, buffering only the index tables and one partial block."""

    def __init__(self, stream: pa.NativeFile, bits: int, block_ids: int):
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._waiting = np.empty(0, np.int32)
        self._block_sizes = []
        self._checksums = []
        self._doc_ids = []
        self._lengths = []

    def _write_block(self, ids: np.ndarray) -> None:
        data = pack(ids, self._bits)
        self._stream.write(data)
        self._block_sizes.append(len(data))
        self._checksums.append(zlib.crc32(data))

    def add(self, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        self._doc_ids.append(np.array(doc_ids, "<i8"))
        self._lengths.append(lengths)
        ids = np.concatenate([self._waiting, ids])
        aligned_length = len(ids) - len(ids) % self._block_ids
        for start in range(0, aligned_length, self._block_ids):
            self._write_block(ids[start : start + self._block_ids])
        self._waiting = ids[aligned_length:].copy()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block(self._waiting)
        doc_ids = np.concatenate(self._doc_ids)
        self._stream.write(
            lengths_to_offsets(self._block_sizes).astype("<i8").tobytes()
        )
        self._stream.write(np.array(self._checksums, "<u4").tobytes())
        self._stream.write(doc_ids.tobytes())
        self._stream.write(
            lengths_to_offsets(np.concatenate(self._lengths)).astype("<i8").tobytes()
        )
        counts = len(self._checksums), len(doc_ids)
        self._stream.write(
            struct.pack(_TRAILER, self._bits, self._block_ids, *counts, _MAGIC)
        )


class PackedReader:
    """Random-access reader. ``starts[i : i + 2]`` is the token range of document ``doc_ids[i]``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        index_end = file.size() - struct.calcsize(_TRAILER)
        trailer = (
            file.read_at(file.size() - index_end, index_end) if index_end > 0 else b""
        )
        if not trailer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        self.bits, self._block_ids, n_blocks, n_docs, _ = struct.unpack(
            _TRAILER, trailer
        )
        fields = (
            ("<i8", n_blocks + 1),
            ("<u4", n_blocks),
            ("<i8", n_docs),
            ("<i8", n_docs + 1),
        )
        layout = np.dtype([("", dtype, (count,)) for dtype, count in fields])
        (tables,) = np.frombuffer(
            file.read_at(layout.itemsize, index_end - layout.itemsize), layout
        )
        self._offsets, self._checksums, self.doc_ids, self.starts = map(
            np.array, tables
        )

    def _block(self, block_idx: int) -> np.ndarray:
        start, stop = self._offsets[block_idx : block_idx + 2].tolist()
        data = self._file.read_at(stop - start, start)
        if zlib.crc32(data) != self._checksums[block_idx]:
            raise ValueError(f"block {block_idx} of a token file is damaged")
        return unpack(data, self.bits)[: self._block_ids]

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return a non-empty range of tokens, reading only the blocks that overlap it."""
        first_block, offset = divmod(start, self._block_ids)
        blocks = map(self._block, range(first_block, -(-stop // self._block_ids)))
        return np.concatenate(list(blocks))[offset : offset + stop - start]

"""A file format that bit-packs token ids at the smallest possible fixed width.

All integers are little-endian. The file consists of

1. byte-aligned blocks of whole documents, with ids packed least significant bit first;
2. an index of 64-bit integers: document ids, document token offsets, block token offsets and block
   byte offsets, the last three each followed by an end offset;
3. a footer: the document count, the block count, the bit width, and a magic number.
"""

import struct
from collections.abc import Iterator
from itertools import pairwise
from typing import BinaryIO

import numpy as np

from offerlake.llm.arrays import offsets_of, unaligned_uint64_view

_MAGIC = b"TOKBITS1"
_FOOTER_FORMAT = "<qqq8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
# A group of eight ids is byte-aligned at any bit width.
_IDS_PER_GROUP = 8


def get_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to store any id in the vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_bits(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack ids using ``bit_width`` bits each. The width must be between 1 and 32."""
    if not 1 <= bit_width <= 32 or int(ids.max(initial=0)) >> bit_width:
        raise ValueError(f"The ids cannot be stored in {bit_width} bits.")
    if not len(ids):
        return b""
    groups = np.pad(ids, (0, -len(ids) % _IDS_PER_GROUP)).reshape(-1, _IDS_PER_GROUP)
    packed = np.zeros((len(groups), bit_width + 8), np.uint8)
    for lane in range(_IDS_PER_GROUP):
        byte_offset, shift = divmod(lane * bit_width, 8)
        words = unaligned_uint64_view(packed, len(groups), byte_offset, bit_width + 8)
        words |= groups[:, lane].astype(np.uint64) << shift
    return packed[:, :bit_width].tobytes()[: -(-len(ids) * bit_width // 8)]


def unpack_bits(data: bytes, bit_width: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from the output of ``pack_bits``."""
    groups = np.empty((count // _IDS_PER_GROUP + 1, _IDS_PER_GROUP), np.uint32)
    padded = data.ljust(len(groups) * bit_width + 8, b"\0")
    for lane in range(_IDS_PER_GROUP):
        byte_offset, shift = divmod(lane * bit_width, 8)
        groups[:, lane] = (
            unaligned_uint64_view(padded, len(groups), byte_offset, bit_width) >> shift
            & 2**bit_width - 1
        )
    return groups.ravel()[:count]


class TokenWriter:
    """Writes documents to a stream one block at a time. Document ids must be in ascending order."""

    def __init__(self, stream: BinaryIO, bit_width: int) -> None:
        self._stream, self._bits = stream, bit_width
        self.doc_ids: list[int] = []
        self.doc_tokens: list[int] = []
        self._block_tokens: list[int] = []
        self._block_bytes: list[int] = []

    def add_block(
        self, doc_ids: list[int], token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append a block of documents. ``offsets`` group the ``token_ids`` by document."""
        self._stream.write(block := pack_bits(token_ids, self._bits))
        self.doc_ids += doc_ids
        self.doc_tokens += np.diff(offsets).tolist()
        self._block_tokens.append(len(token_ids))
        self._block_bytes.append(len(block))

    def finish(self) -> None:
        """Append the index and the footer."""
        offset_arrays = map(
            offsets_of, (self.doc_tokens, self._block_tokens, self._block_bytes)
        )
        for column in (self.doc_ids, *offset_arrays):
            self._stream.write(np.asarray(column, "<i8").tobytes())
        counts = len(self.doc_ids), len(self._block_bytes)
        self._stream.write(struct.pack(_FOOTER_FORMAT, *counts, self._bits, _MAGIC))


class TokenReader:
    """Random access to a token file. Only the index and the requested bytes are read."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        footer_offset = stream.seek(0, 2) - _FOOTER_BYTES
        if footer_offset < 0 or not (
            footer := self._bytes(footer_offset, _FOOTER_BYTES)
        ).endswith(_MAGIC):
            raise ValueError("This is not a complete token file.")
        num_docs, num_blocks, self.bits, _ = struct.unpack(_FOOTER_FORMAT, footer)
        section_ends = np.cumsum(
            [num_docs, num_docs + 1, num_blocks + 1, num_blocks + 1]
        )
        index = np.frombuffer(
            self._bytes(footer_offset - 8 * section_ends[-1], 8 * section_ends[-1]),
            "<i8",
        )
        self.doc_ids, self.doc_starts, self._block_starts, self._block_offsets = (
            np.split(index, section_ends[:-1])
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``."""
        if not 0 <= start <= stop <= self._block_starts[-1]:
            raise IndexError(f"The file has no tokens {start} to {stop}.")
        chunks = [np.empty(0, np.uint32)]
        while start < stop:
            block = np.searchsorted(self._block_starts, start, "right") - 1
            end = min(stop, self._block_starts[block + 1])
            group, num_skipped = divmod(
                start - self._block_starts[block], _IDS_PER_GROUP
            )
            count = int(num_skipped + end - start)
            offset = self._block_offsets[block] + group * self.bits
            data = self._bytes(offset, -(-count * self.bits // 8))
            chunks.append(unpack_bits(data, self.bits, count)[num_skipped:])
            start = end
        return np.concatenate(chunks)

    def document(self, doc_id: int) -> np.ndarray:
        """Read the token ids of one document."""
        index = np.searchsorted(self.doc_ids, doc_id)
        if doc_id not in self.doc_ids[index : index + 1]:
            raise KeyError(doc_id)
        return self.tokens(self.doc_starts[index], self.doc_starts[index + 1])

    def blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each block's document ids, token offsets (including the end) and token ids."""
        for start, end in pairwise(
            np.searchsorted(self.doc_starts, self._block_starts)
        ):
            offsets = self.doc_starts[start : end + 1]
            yield self.doc_ids[start:end], offsets, self.tokens(offsets[0], offsets[-1])

    def _bytes(self, offset: int, size: int) -> bytes:
        self._stream.seek(int(offset))
        return self._stream.read(int(size))

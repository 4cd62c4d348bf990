"""Vectorised splitting of UTF-8 encoded texts into words and shingles."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from offerlake.llm.arrays import (
    GOLDEN_GAMMA,
    bounded_slices,
    mix64,
    offsets_of,
    concat_ranges,
    unaligned_uint64_view,
)

SPACE, LINE_FEED = b" \n"

_CHUNK_BYTES = 1 << 20
# Minimum size counted per row, which bounds the row count in a chunk of very short texts.
_MIN_ROW_BYTES = 1 << 10
_MAX_VECTORISED_WORD_BYTES = 64
_LOW_BYTES_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def build_fold_table(separators: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` table that lowercases ASCII and maps separators to spaces."""
    table = bytearray(bytes(range(256)).lower())
    for byte in separators:
        table[byte] = SPACE
    return bytes(table)


_WHITESPACE_FOLD_TABLE = build_fold_table(b"\t\n\v\f\r ")


def to_utf8_bytes(column: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text. Nulls are treated as empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


@dataclass(frozen=True)
class Texts:
    """Newline-terminated texts stored in one buffer and delimited by ``offsets``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Texts":
        sizes = np.array([len(text) + 1 for text in texts], np.int64)
        return cls(b"\n".join([*texts, b""]), offsets_of(sizes))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def codes(self) -> np.ndarray:
        """The buffer as an array of bytes."""
        return np.frombuffer(self.data, np.uint8)

    def part(self, start: int, stop: int) -> "Texts":
        """Return the texts in the range ``[start, stop)``."""
        offsets = self.offsets[start : stop + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def lines(self) -> tuple["Texts", np.ndarray]:
        """Return each line as a separate text, with offsets that group the lines by source text."""
        offsets = np.append(0, np.flatnonzero(self.codes == LINE_FEED) + 1)
        return Texts(self.data, offsets), np.searchsorted(offsets, self.offsets)

    def words(self) -> "Words":
        """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
        normalised = self.data.translate(_WHITESPACE_FOLD_TABLE) + b" " * 8
        is_word_byte = np.frombuffer(normalised, np.uint8) != SPACE
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2]
        hashes = _hash_spans(normalised, starts, ends - starts)
        return Words(hashes, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """The 64-bit hash and byte span of each word. ``offsets`` group the words by text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles, with offsets that group them by text.

        A text with fewer than ``width`` words yields one shingle, or none if it has no words.
        """
        word_counts = np.diff(self.offsets)
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        padded_offsets = offsets_of(word_counts + width)
        padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = self.hashes
        rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for shift in range(width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
        return mix64(
            rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
        ), offsets_of(shingle_counts)


def iter_text_chunks(
    column: pa.Array, size: int = _CHUNK_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Yield ``(row_slice, texts)`` chunks of about ``size`` bytes. Texts are never split."""
    row_sizes = np.maximum(
        pc.binary_length(column).fill_null(0).to_numpy(), _MIN_ROW_BYTES
    )
    for row_slice in bounded_slices(row_sizes, size):
        yield row_slice, Texts.of(to_utf8_bytes(column[row_slice]))


def iter_document_chunks(
    batches: Iterable[pa.RecordBatch], size: int = _CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield a partition's rows as ``(batch, texts)`` chunks of about ``size`` bytes."""
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"], size):
            yield batch[row_slice], texts


def _hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash spans eight bytes at a time. ``data`` needs eight padding bytes after the last span."""
    uint64_view = unaligned_uint64_view(data, len(data) - 7, 0, 1)
    first_block = uint64_view[starts] & _LOW_BYTES_MASKS[np.minimum(sizes, 8)]
    hashes = mix64(first_block + sizes.view(np.uint64) * GOLDEN_GAMMA)
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _MAX_VECTORISED_WORD_BYTES, 8):
        remaining_bytes = sizes[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTES_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] + block)
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + sizes[index]]
        )
    return hashes

"""Batch text encoding with a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
import string
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from offerlake.llm.arrays import offsets_of, concat_ranges

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Bytes of text to encode per chunk.
ENCODING_CHUNK_BYTES = 2 << 20

_MAX_CACHED_PIECES = 1_500_000
_PIECES_PER_CALL = 256
_SPECIAL_TOKEN_PATTERN = re.compile(r"<[^\s.,;:!?]*")
_SPACE, _SOLID, _STOP, _ALPHANUMERIC = 1, 2, 4, 8
# _SOLID flags bytes that cannot start Unicode whitespace or a special token ("<").
_UNSAFE_BOUNDARY_BYTES = bytes(range(33)) + b"<\xc2\xe1\xe2\xe3"
_BYTE_FLAGS = bytes(
    _SPACE * (byte in b" \n")
    + _SOLID * (byte not in _UNSAFE_BOUNDARY_BYTES)
    + _STOP * (byte in b".,;:!?")
    + _ALPHANUMERIC * (chr(byte) in string.ascii_letters + string.digits)
    for byte in range(256)
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, broadcast so that executors do not need access to its file."""

    definition: Broadcast
    size: int
    splits_at_words: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer file, defaulting to the byte-level tokenizer in ``TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        size = max(tokenizer.get_vocab().values()) + 1
        return cls(
            spark.sparkContext.broadcast(definition),
            size,
            _is_plain_byte_level_bpe(definition),
        )

    def encoder(self) -> "Encoder":
        """Create an encoder for a single task."""
        tokenizer = Tokenizer.from_str(self.definition.value)
        return CachingEncoder(tokenizer) if self.splits_at_words else Encoder(tokenizer)


class Encoder:
    """Encodes full texts without adding special tokens."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts as a flat array of token ids, with offsets that group them by text."""
        ids_per_text = [self._ids(text.decode(errors="replace")) for text in texts]
        token_counts = np.array([len(ids) for ids in ids_per_text], np.int64)
        return np.fromiter(chain.from_iterable(ids_per_text), np.uint32), offsets_of(
            token_counts
        )

    def _ids(self, text: str | list[str]) -> list[int]:
        options = {
            "is_pretokenized": isinstance(text, list),
            "add_special_tokens": False,
        }
        return self._tokenizer.encode_batch_fast([text], **options)[0].ids


class CachingEncoder(Encoder):
    """Produces the same ids as ``Encoder`` for a byte-level tokenizer, caching each distinct word.

    Such a tokenizer never merges across the space before a word, nor a word with its trailing
    punctuation. Texts are split into pieces at those boundaries, and each piece's ids are cached.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if len(self._pieces) > _MAX_CACHED_PIECES:
            self._forget()
        # The cache is copied as it grows, and Arrow's pool would otherwise retain the old buffers.
        pa.default_memory_pool().release_unused()
        pieces, offsets, has_space_prefix = _pretokenize(texts)
        dict_encoded = pieces.dictionary_encode()
        dict_indices = dict_encoded.indices.to_numpy()
        slots = self._slots_of(dict_encoded.dictionary)
        is_word_start = np.zeros(len(slots), bool)
        is_word_start[dict_indices] = has_space_prefix
        for can_concatenate in (True, False):
            cache_misses = np.flatnonzero(
                (slots < 0) & (is_word_start == can_concatenate)
            )
            slots[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))
            self._learn(dict_encoded.dictionary.take(cache_misses), can_concatenate)
        starts = self._offsets[slots]
        token_counts = (self._offsets[slots + 1] - starts)[dict_indices]
        return (
            self._known_ids[concat_ranges(starts[dict_indices], token_counts)],
            offsets_of(token_counts)[offsets],
        )

    def _slots_of(self, distinct_pieces: pa.Array) -> np.ndarray:
        """Return each piece's cache slot, or -1. The hash table is built on the smaller side."""
        piece_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(piece_indices >= 0)
        slots = np.full(len(distinct_pieces), -1)
        slots[piece_indices[cache_hits]] = cache_hits
        return slots

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_binary())
        self._known_ids = np.empty(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def _learn(self, pieces: pa.Array, can_concatenate: bool) -> None:
        """Encode and cache new pieces. Space-prefixed pieces encode faster when concatenated."""
        words = [piece.decode(errors="replace") for piece in pieces.to_pylist()]
        batches = (
            words[i : i + _PIECES_PER_CALL]
            for i in range(0, len(words), _PIECES_PER_CALL)
        )
        inputs = map("".join, batches) if can_concatenate else batches
        ids = np.fromiter(chain.from_iterable(map(self._ids, inputs)), np.uint32)
        # Tokens cover the pieces' bytes exactly, so byte lengths show where each piece's ids end.
        byte_ends = (
            pc.binary_length(pa.array(words, pa.large_string())).to_numpy().cumsum()
        )
        token_ends = np.searchsorted(offsets_of(self._token_bytes[ids]), byte_ends)
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._offsets = np.append(self._offsets, len(self._known_ids) + token_ends)
        self._known_ids = np.append(self._known_ids, ids)


def _pretokenize(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts and return the pieces, per-text offsets and a mask of space-prefixed words."""
    data = b"".join(texts)
    text_offsets = offsets_of(np.array([len(text) for text in texts], np.int64))
    flags = np.frombuffer(data.translate(_BYTE_FLAGS), np.uint8)
    is_space_prefix = np.zeros(len(data) + 1, bool)
    is_space_prefix[:-2] = (flags[:-1] & _SPACE > 0) & (flags[1:] & _SOLID > 0)
    # A text's trailing space must not prefix the first word of the next text.
    is_space_prefix[text_offsets - 1] = False
    is_boundary = is_space_prefix.copy()
    is_boundary[1:-1] |= (flags[:-1] & _ALPHANUMERIC > 0) & (flags[1:] & _STOP > 0)
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)
    return pieces, np.searchsorted(starts, text_offsets), is_space_prefix[starts[:-1]]


def _is_plain_byte_level_bpe(definition: str) -> bool:
    """Check if the tokenizer is plain byte-level BPE, for which ``CachingEncoder`` is exact."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            token["content"].isascii()
            and _SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )

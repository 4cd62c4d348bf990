"""Language-independent features that measure text structure and repetition."""

import string

import numpy as np
import pyarrow as pa

from offerlake.llm.arrays import offsets_of, get_segment_ids, run_starts, segment_sums
from offerlake.llm.texts import Texts, iter_text_chunks

# Byte classes whose proportions are features. Unlisted ASCII bytes count as symbols.
_BYTE_CLASSES = {
    "symbol": b"",
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 12
# High bits of the sort key reserved for the text index. The remaining bits hold the hash.
_TEXT_BITS = 12

FEATURE_NAMES = (
    *(f"{class_name}_share" for class_name in _BYTE_CLASSES),
    "words",
    "mean_word_length",
    "word_length_variance",
    "short_word_share",
    "long_word_share",
    "stutter_share",
    "distinct_word_share",
    "word_concentration",
    "distinct_trigram_share",
    "words_per_line",
    "distinct_line_share",
)


def extract_text_features(column: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURE_NAMES`` from each full text. Nulls are treated as empty."""
    chunk_features = (_compute_features(texts) for _, texts in iter_text_chunks(column))
    matrices = [
        np.column_stack([features[name] for name in FEATURE_NAMES])
        for features in chunk_features
    ]
    return np.concatenate([np.empty((0, len(FEATURE_NAMES))), *matrices])


def _compute_features(texts: Texts) -> dict[str, np.ndarray]:
    class_ids = np.frombuffer(texts.data.translate(_BYTE_CLASS_TABLE), np.uint8)
    byte_features = {
        f"{name}_share": _segment_means(class_ids == class_id, texts.offsets)
        for class_id, name in enumerate(_BYTE_CLASSES)
    }
    words = texts.words()
    word_counts = np.diff(words.offsets)
    lengths = (words.ends - words.starts).astype(float)
    mean_length = _segment_means(lengths, words.offsets)
    repeats_previous = words.hashes == np.roll(words.hashes, 1)
    repeats_previous[words.offsets[:-1][word_counts > 0]] = False
    distinct_word_share, concentration = _diversity_stats(words.hashes, words.offsets)
    lines, line_offsets = texts.lines()
    line_hashes = segment_sums(
        words.hashes, np.searchsorted(words.starts, lines.offsets)
    )
    return byte_features | {
        "words": word_counts,
        "mean_word_length": mean_length,
        "word_length_variance": _segment_means(lengths**2, words.offsets)
        - mean_length**2,
        "short_word_share": _segment_means(lengths <= _SHORT_WORD_BYTES, words.offsets),
        "long_word_share": _segment_means(lengths >= _LONG_WORD_BYTES, words.offsets),
        "stutter_share": _segment_means(repeats_previous, words.offsets),
        "distinct_word_share": distinct_word_share,
        "word_concentration": concentration,
        "distinct_trigram_share": _diversity_stats(*words.shingles(3))[0],
        "words_per_line": word_counts / np.diff(line_offsets),
        "distinct_line_share": _diversity_stats(line_hashes, line_offsets)[0],
    }


def _segment_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return segment_sums(values, offsets) / np.maximum(np.diff(offsets), 1)


def _diversity_stats(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's distinct-value ratio and collision probability (Simpson index)."""
    sizes = np.diff(offsets)
    segment_ids = get_segment_ids(sizes)
    keys = np.sort(
        segment_ids.view(np.uint64) << (64 - _TEXT_BITS) | hashes >> _TEXT_BITS
    )
    starts = run_starts(keys)
    run_lengths = np.diff(starts, append=len(keys))
    distinct_counts = np.bincount(segment_ids[starts], minlength=len(sizes))
    equal_pairs = segment_sums(
        run_lengths * (run_lengths - 1), offsets_of(distinct_counts)
    )
    return distinct_counts / np.maximum(sizes, 1), equal_pairs / np.maximum(
        sizes * (sizes - 1), 1
    )

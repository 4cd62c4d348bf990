"""Bounded-size Bloom filters that let a scan skip most rows a downstream join would not match."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    expr,
    lit,
    pmod,
    shiftright,
)

# Two primes: the bitmap size in bits (just under 4 MiB) and the multiplier for combining key columns.
_NUM_BITS = 33_554_393
_STRIDE = 1_000_003
# Each hash sets four bits in one word. Four 6-bit fields select the bits; the rest selects the word.
_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24
_HASHES_PER_WORD = 2
_MAX_WORDS = 1 << 23


@dataclass(frozen=True)
class KeyFilter:
    """A single-hash Bloom filter on integer keys. More keys only raise the false positive rate."""

    bitmap: Broadcast

    @classmethod
    def of(cls, keys: DataFrame) -> "KeyFilter":
        """Build a filter from the rows of ``keys``, a DataFrame of integer columns."""
        bit = lit(0).cast("long")
        for column in keys.columns:
            bit = pmod(bit * _STRIDE + pmod(column, lit(_NUM_BITS)), lit(_NUM_BITS))
        words = (
            keys.select(bit.alias("bit"))
            .groupBy(shiftright("bit", 6).alias("index"))
            .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")).alias("word"))
            .toArrow()
        )
        bitmap = np.zeros(_NUM_BITS // 64 + 1, np.int64)
        bitmap[words["index"].to_numpy()] = words["word"].to_numpy()
        return cls(keys.sparkSession.sparkContext.broadcast(bitmap))

    def may_hold(self, *columns: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible; false negatives are not."""
        bit = 0
        for column in columns:
            bit = (bit * _STRIDE + column.astype(np.int64) % _NUM_BITS) % _NUM_BITS
        return (self.bitmap.value[bit >> 6] >> (bit & 63) & 1).astype(bool)


@dataclass(frozen=True)
class HashFilter:
    """A Bloom filter on 64-bit hashes, for scans that probe far more keys than it contains.

    It is sized by key count, up to 64 MiB. Below that cap, the false positive rate is about 0.1%.
    """

    bitmap: Broadcast

    @classmethod
    def of(cls, hashes: DataFrame) -> "HashFilter":
        """Build a filter from the values of ``hashes``, a single-column DataFrame."""
        hashes = hashes.toDF("hash")
        distinct_count = hashes.agg(approx_count_distinct("hash")).first()[0]
        num_words = min(distinct_count // _HASHES_PER_WORD + 1, _MAX_WORDS)
        index = (
            pmod(shiftright("hash", _WORD_SHIFT), lit(num_words))
            .cast("int")
            .alias("index")
        )
        bit_masks = (
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        word = bit_or(expr(" | ".join(bit_masks))).alias("word")
        words = hashes.groupBy(index).agg(word).toArrow()
        bitmap = np.zeros(num_words, np.int64)
        bitmap[words["index"].to_numpy()] = words["word"].to_numpy()
        return cls(hashes.sparkSession.sparkContext.broadcast(bitmap))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        bitmap = self.bitmap.value
        words = bitmap[(hashes >> _WORD_SHIFT) % len(bitmap)]
        all_bits_set = 1
        for shift in _BIT_SHIFTS:
            all_bits_set &= words >> (hashes >> shift & 63)
        return all_bits_set.astype(bool)

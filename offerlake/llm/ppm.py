"""Byte-level prediction by partial matching (PPM) with a context trie sharded across tasks.

Each byte is predicted from the longest known preceding context. If the byte was never seen in that
context, the model escapes to the next shorter one, and finally to a uniform distribution. Escape
probabilities use method D (Howard, 1993), and bytes seen in an escaped context are excluded from
shorter contexts.

An n-gram is a byte and the ``order`` bytes before it, packed into one big-endian integer.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from offerlake.llm.arrays import offsets_of, concat_ranges, run_starts
from offerlake.llm.corpus import get_partition_count

# Together, these two limits cap the top of the trie and each branch at 256 ** 3 n-grams.
MAX_ORDER = 5
_TOP_LEVELS = 3
_GRAMS_PER_SHARD = 500_000


def extract_ngrams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an n-gram for every byte and end-of-text marker, plus the offsets of each text.

    Line feeds serve as start padding and as the end marker, so the texts must not contain them.
    """
    data = b"".join(b"\n" * order + text + b"\n" for text in texts)
    sizes = np.array([len(text) + 1 for text in texts], np.int64)
    windows = np.ndarray((len(data),), ">u8", data + bytes(8), 0, (1,))
    keep_mask = np.ones(len(data), bool)
    keep_mask[
        concat_ranges(np.cumsum(sizes + order) - order, np.full(len(texts), order))
    ] = False
    return (windows >> 8 * (7 - order))[keep_mask].view(np.int64), offsets_of(sizes)


@dataclass(frozen=True)
class _ContextLevel:
    """Contexts of a single length and the n-grams that extend them, both sorted ascending.

    For each context, ``totals`` is the sum of its counts, ``kinds`` is the number of distinct bytes
    that follow it, and ``excluded`` is the total count of those bytes in the next shorter context.
    Every array ends with a sentinel entry for unknown keys.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    excluded: np.ndarray


@dataclass(frozen=True)
class ContextTrie:
    """A trie of contexts, read backwards from the predicted byte and stored level by level."""

    levels: tuple[_ContextLevel, ...] = ()

    def grown(
        self, ngrams: np.ndarray, counts: np.ndarray, order: int
    ) -> "ContextTrie":
        """Return a copy extended with levels up to ``order``, built from the n-gram counts."""
        levels = list(self.levels)
        for length in range(len(levels), order + 1):
            keys, inverse = np.unique(
                ngrams & _low_bytes_mask(length + 1), return_inverse=True
            )
            level_counts = np.bincount(inverse, counts, len(keys))
            parent_counts = np.zeros(len(keys))
            if levels:
                parent_counts = levels[-1].counts[
                    _find_key_indices(levels[-1].grams, keys & _low_bytes_mask(length))
                ]
            offsets = run_starts(keys >> 8)
            sums = (
                np.add.reduceat(values, offsets)
                for values in (level_counts, np.ones(len(keys)), parent_counts)
            )
            columns = keys, level_counts, keys[offsets] >> 8, *sums
            levels.append(_ContextLevel(*(np.append(column, 0) for column in columns)))
        return ContextTrie(tuple(levels))

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each n-gram's last byte given the preceding bytes."""
        probabilities = np.ones(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_total = excluded_distinct = np.zeros(len(ngrams))
        for length, level in reversed(list(enumerate(self.levels))):
            keys = ngrams[pending] & _low_bytes_mask(length + 1)
            context = _find_key_indices(level.contexts, keys >> 8)
            count = level.counts[_find_key_indices(level.grams, keys)]
            total = level.totals[context] - excluded_total
            escapes = count == 0
            weight = np.where(
                escapes, (level.kinds[context] - excluded_distinct) / 2, count - 0.5
            )
            probabilities[pending] *= np.where(
                total > 0, weight / np.maximum(total, 1), 1
            )
            pending = pending[escapes]
            context = context[escapes]
            excluded_total = level.excluded[context]
            excluded_distinct = level.kinds[context]
        probabilities[pending] /= 256 - excluded_distinct
        return np.log10(probabilities)


@dataclass(frozen=True)
class ShardedTrie:
    """A distributed trie: the top levels are broadcast and each branch is assigned to one shard."""

    counts: DataFrame
    order: int
    top_counts: Broadcast
    shards: int

    @classmethod
    def of(cls, counts: DataFrame, order: int) -> "ShardedTrie":
        """Build a trie from a DataFrame of distinct n-grams (``key``) and counts (``seen``)."""
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be from 1 to {MAX_ORDER}.")
        spark = counts.sparkSession
        suffix = col("key").bitwiseAND(_low_bytes_mask(min(order, _TOP_LEVELS)))
        top_counts = counts.groupBy(suffix).agg(F.sum("seen")).toArrow()
        broadcast_counts = spark.sparkContext.broadcast(
            [column.to_numpy() for column in top_counts.columns]
        )
        return cls(
            counts,
            order,
            broadcast_counts,
            get_partition_count(spark, counts.count(), _GRAMS_PER_SHARD),
        )

    def log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Score distinct n-grams, returning each ``key`` and its log10 probability as ``value``."""
        order, top_counts = self.order, self.top_counts
        top_levels = min(order, _TOP_LEVELS)

        def score_shard(queries: pa.Table, counts: pa.Table) -> pa.Table:
            top_trie = ContextTrie().grown(*top_counts.value, top_levels - 1)
            trie = top_trie.grown(
                counts["key"].to_numpy(), counts["seen"].to_numpy(), order
            )
            keys = queries["key"].to_numpy()
            return pa.table({"key": keys, "value": trie.log_probabilities(keys)})

        branch = shiftright("key", 8).bitwiseAND(_low_bytes_mask(top_levels))
        shard = pmod(xxhash64(branch), lit(self.shards)).alias("shard")
        queries_by_shard = ngrams.select(shard, col("key").alias("key")).groupBy(
            "shard"
        )
        counts_by_shard = self.counts.select(shard, "key", "seen").groupBy("shard")
        return queries_by_shard.cogroup(counts_by_shard).applyInArrow(
            score_shard, "key bigint, value double"
        )


def _low_bytes_mask(num_bytes: int) -> int:
    return (1 << 8 * num_bytes) - 1


def _find_key_indices(level_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's index in ``level_keys``, or the sentinel index if it is missing."""
    indices = np.searchsorted(level_keys[:-1], keys)
    return np.where(level_keys[indices] == keys, indices, len(level_keys) - 1)

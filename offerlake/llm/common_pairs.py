"""Candidate source search for spans whose start and end phrases occur in many documents.

A header and footer form such a phrase pair, and comparing all documents that contain them would be
quadratic. Prefix filtering avoids this: each word missing from a source costs one edit, so with a
budget of k edits, a source must contain at least one of the span's k + 1 rarest words. Those words
are looked up in an inverted index, and only the matching documents are checked.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from offerlake.llm.arrays import (
    bounded_slices,
    from_binary,
    offsets_of,
    get_segment_ids,
    concat_ranges,
    run_starts,
    segment_sums,
    to_binary,
)
from offerlake.llm.chaining import ROUNDING_TOLERANCE
from offerlake.llm.corpus import get_partition_count

# Repeated phrases make a span's boundaries ambiguous, but it always covers size words from start.
SPAN_DTYPE = np.dtype([("start", "<i4"), ("size", "<i4"), ("most", "<i4")])

# A tile compares the unresolved spans in one block of a phrase pair's documents with another block.
_HOLDERS_PER_BLOCK = 4096
_ENTRIES_PER_BATCH = 1 << 18
_CANDIDATE_SCHEMA = pa.schema({"doc_id": pa.int64(), "source_id": pa.int64()})


def merge_similar_spans(spans: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Merge nearly identical spans within each list delimited by ``offsets``.

    Alternating phrases produce a span for every combination of occurrences. Spans whose endpoints
    fall in the same bins (at most a quarter of the span size) are merged into their intersection,
    with the edit budget of the longest. A source of any of them therefore matches the merged span.
    """
    list_ids = get_segment_ids(np.diff(offsets))
    starts = spans["start"]
    ends = starts + spans["size"]
    bin_shift = np.frexp(spans["size"] // 8)[1]
    order = np.lexsort(
        bin_keys := (ends >> bin_shift, starts >> bin_shift, bin_shift, list_ids)
    )
    group_starts = run_starts(*(column[order] for column in bin_keys))
    merged = np.empty(len(group_starts), SPAN_DTYPE)
    merged["start"] = np.maximum.reduceat(starts[order], group_starts)
    merged["size"] = np.minimum.reduceat(ends[order], group_starts) - merged["start"]
    merged["most"] = np.maximum.reduceat(spans["most"][order], group_starts)
    return to_binary(merged, np.searchsorted(group_starts, offsets))


def find_candidate_sources(
    unresolved: DataFrame, pair_docs: DataFrame, ranks: range, min_identity: float
) -> DataFrame:
    """Pair each ``doc_id`` with every ``source_id`` that has enough words of one of its spans.

    ``unresolved`` holds the spans in its ``stretches`` column. ``pair_docs`` lists the ``words`` of
    each ``source`` of a ``pair``, including the unresolved documents. Only sources whose rank is in
    ``ranks`` are considered.
    """
    block = expr(f"(rank - 1) div {_HOLDERS_PER_BLOCK}")
    min_block, max_block = (
        lit((rank - 1) // _HOLDERS_PER_BLOCK) for rank in (ranks[0], ranks[-1])
    )
    pair_docs = pair_docs.select("pair", "source.*", "rank", "words")
    queries = unresolved.select("pair", "doc_id", "stretches").join(
        pair_docs, ["pair", "doc_id"]
    )
    queries = queries.withColumn("row", block)
    sources = pair_docs.filter(col("rank").between(ranks[0], ranks[-1])).withColumn(
        "column", block
    )
    sources = sources.join(queries.select("pair", "row").distinct(), "pair")
    queries = queries.withColumn(
        "column", explode(sequence(min_block, least("row", max_block)))
    )
    replicated_rows = pair_docs.agg(F.sum(least(block, max_block) + 1)).first()[0] or 0
    num_buckets = get_partition_count(
        unresolved.sparkSession, replicated_rows, _HOLDERS_PER_BLOCK
    )

    def bucket_by_tile(df: DataFrame) -> GroupedData:
        tile = xxhash64("pair", "row", "column")
        tiled = df.filter(col("column") <= col("row")).withColumn("tile", tile)
        tiled = tiled.withColumn("bucket", pmod("tile", lit(num_buckets)))
        # Both sides share lineage, so alias the columns to avoid ambiguity in the cogroup.
        return tiled.select(*(col(name).alias(name) for name in tiled.columns)).groupBy(
            "bucket"
        )

    def match_bucket(left: pa.Table, right: pa.Table) -> pa.Table:
        matches = (
            _match_spans_to_sources(left, right, min_identity)
            if len(left) and len(right)
            else []
        )
        return (
            pa.Table.from_batches(matches, _CANDIDATE_SCHEMA)
            .group_by(_CANDIDATE_SCHEMA.names)
            .aggregate([])
        )

    cogrouped = bucket_by_tile(queries).cogroup(bucket_by_tile(sources))
    return cogrouped.applyInArrow(
        match_bucket, "doc_id bigint, source_id bigint"
    ).distinct()


class _WordIndex:
    """Inverted index from (tile, word) to the source excerpts that contain the word."""

    def __init__(self, excerpts: pa.Array, tiles: np.ndarray) -> None:
        words, offsets = from_binary(excerpts, np.uint32)
        self._held, _ = _value_counts(get_segment_ids(np.diff(offsets)) << 32 | words)
        keys = tiles[self._held >> 32] << 32 | self._held & 0xFFFFFFFF
        order = np.argsort(keys)
        self._keys, self.holders = keys[order], self._held[order] >> 32

    def find(
        self, tiles: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and length of each word's posting list in ``holders``."""
        keys = tiles << 32 | words
        starts = np.searchsorted(self._keys, keys)
        return starts, np.searchsorted(self._keys, keys, "right") - starts

    def lacks(self, source_idx: np.ndarray, words: np.ndarray) -> np.ndarray:
        keys = source_idx << 32 | words
        return self._held.take(np.searchsorted(self._held, keys), mode="clip") != keys


def _match_spans_to_sources(
    queries: pa.Table, sources: pa.Table, min_identity: float
) -> Iterator[pa.RecordBatch]:
    _, tiles = np.unique(
        np.append(queries["tile"], sources["tile"]), return_inverse=True
    )
    index = _WordIndex(sources["words"].combine_chunks(), tiles[len(queries) :])
    source_ids, min_sizes, max_sizes = (
        sources[name].to_numpy() for name in ("doc_id", "least", "most")
    )

    spans, offsets = from_binary(queries["stretches"].combine_chunks(), SPAN_DTYPE)
    query_idx = get_segment_ids(np.diff(offsets))
    # A pair that is very frequent in a document has several excerpts; only some contain a given span.
    in_excerpt = spans["start"] >= queries["start"].to_numpy()[query_idx]
    in_excerpt &= spans["start"] + spans["size"] <= queries["end"].to_numpy()[query_idx]
    spans = spans[in_excerpt]
    query_idx = query_idx[in_excerpt]
    words, offsets = from_binary(queries["words"].combine_chunks(), np.uint32)
    starts = spans["start"] + (offsets[:-1] - queries["start"].to_numpy())[query_idx]
    doc_ids = queries["doc_id"].to_numpy()[query_idx]
    max_edits = spans["most"] * (1 - min_identity) + ROUNDING_TOLERANCE
    for batch in bounded_slices(sizes := spans["size"], _ENTRIES_PER_BATCH):
        entries = (
            get_segment_ids(sizes[batch]) << 32
            | words[concat_ranges(starts[batch], sizes[batch])]
        )
        for span_idx, source_idx in _filter_by_word_overlap(
            entries, tiles[query_idx[batch]], max_edits[batch], index
        ):
            span_idx = span_idx + batch.start
            mask = source_ids[source_idx] < doc_ids[span_idx]
            mask &= (
                max_sizes[source_idx]
                >= sizes[span_idx] * min_identity - ROUNDING_TOLERANCE
            )
            mask &= (
                min_sizes[source_idx] <= spans["most"][span_idx] + max_edits[span_idx]
            )
            yield pa.record_batch(
                [doc_ids[span_idx[mask]], source_ids[source_idx[mask]]],
                _CANDIDATE_SCHEMA,
            )


def _filter_by_word_overlap(
    entries: np.ndarray, tiles: np.ndarray, max_edits: np.ndarray, index: _WordIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (span, source) indices where the source is missing at most ``max_edits`` span words.

    Each entry packs a span index into its upper 32 bits and a word hash into its lower 32 bits.
    """
    entries, term_freqs = _value_counts(entries)
    span_ids = entries >> 32
    words = entries & 0xFFFFFFFF
    sizes = np.bincount(span_ids)
    span_offsets = offsets_of(sizes)
    posting_starts, doc_freqs = index.find(tiles[span_ids], words)
    by_rarity = np.argsort(span_ids << 32 | doc_freqs)
    cum_freqs = offsets_of(term_freqs[by_rarity])
    rarest = by_rarity[
        cum_freqs[:-1] - cum_freqs[span_offsets[span_ids]] <= max_edits[span_ids]
    ]
    for batch in bounded_slices(doc_freqs[rarest], _ENTRIES_PER_BATCH):
        probes = rarest[batch]
        postings = index.holders[
            concat_ranges(posting_starts[probes], doc_freqs[probes])
        ]
        candidates, _ = _value_counts(
            np.repeat(span_ids[probes], doc_freqs[probes]) << 32 | postings
        )
        for sub_batch in bounded_slices(sizes[candidates >> 32], _ENTRIES_PER_BATCH):
            span_idx = candidates[sub_batch] >> 32
            source_idx = candidates[sub_batch] & 0xFFFFFFFF
            entry_idx = concat_ranges(span_offsets[span_idx], sizes[span_idx])
            missing = term_freqs[entry_idx] * index.lacks(
                np.repeat(source_idx, sizes[span_idx]), words[entry_idx]
            )
            mask = (
                segment_sums(missing, offsets_of(sizes[span_idx]))
                <= max_edits[span_idx]
            )
            yield span_idx[mask], source_idx[mask]


def _value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    starts = run_starts(values := np.sort(values))
    return values[starts], np.diff(starts, append=len(values))

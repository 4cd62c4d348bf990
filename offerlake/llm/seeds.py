"""Generate and match seeds: hashed word n-grams used to find documents that share a passage."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from offerlake.llm.arrays import mix64, offsets_of, get_segment_ids, run_starts
from offerlake.llm.chaining import ROUNDING_TOLERANCE
from offerlake.llm.corpus import get_partition_count, materialize
from offerlake.llm.parcels import (
    RECORD_BLOB_SCHEMA,
    from_compressed_blobs,
    from_blobs,
    to_compressed_blobs,
    to_blobs,
)
from offerlake.llm.texts import iter_document_chunks
from offerlake.workspace import self_cleaning

# Longer seeds are slower to hash and barely more selective.
_MAX_SEED_WORDS = 8
# Seeds take more space than the texts, so shuffle them in multiple passes.
_NUM_PASSES = 3
_TEXT_BYTES_PER_BUCKET = 4 << 20
_SEED_DTYPE = np.dtype([("seed", "<u8"), ("position", "<i4"), ("doc_id", "<i8")])
_MATCH_DTYPE = np.dtype(
    [("position", "<i4"), ("doc_id", "<i8"), ("source_id", "<i8"), ("diagonal", "<i4")]
)
RUN_DTYPE = np.dtype([*_MATCH_DTYPE.descr, ("seeds", "<i4")])


def get_seed_length(min_words: int, identity: float) -> int:
    """Return a seed length that guarantees a match in every passage, wherever its edits fall."""
    num_segments = min_words * (1 - identity) + 1
    return max(
        1, min(int(min_words / num_segments + ROUNDING_TOLERANCE), _MAX_SEED_WORDS)
    )


def get_bucket_count(docs: DataFrame) -> int:
    """Return the number of buckets used to partition the documents and their seeds."""
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    return get_partition_count(
        docs.sparkSession, total_bytes / _NUM_PASSES, _TEXT_BYTES_PER_BUCKET
    )


def assign_buckets(doc_ids: np.ndarray, buckets: int) -> np.ndarray:
    """Assign each document to a bucket by hashing its id."""
    return mix64(doc_ids.astype(np.uint64)) % buckets


def iter_matched_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the runs in a partition of ``first_matches``, in chunks of whole documents."""
    return (
        from_compressed_blobs(batch.slice(row, 1), RUN_DTYPE)
        for batch in batches
        for row in range(len(batch))
    )


@self_cleaning
def first_matches(docs: DataFrame, seed_words: int, buckets: int) -> DataFrame:
    """Match each seed of ``seed_words`` words shared by multiple documents to its first occurrence.

    Returns compressed blobs of ``RUN_DTYPE`` records, bucketed by ``doc_id`` and sorted by
    ``position`` within each document. ``seeds`` is the number of consecutive seeds in a run, and
    ``diagonal`` is its position in ``source_id`` minus its position in ``doc_id``. First
    occurrences are omitted, but later occurrences in the same document are included.
    """

    def match_bucket(parcels: pa.Table) -> pa.Table:
        matches = _match_seeds(from_blobs(parcels, _SEED_DTYPE))
        return pa.table(to_blobs(matches, assign_buckets(matches["doc_id"], buckets)))

    def run_pass(pass_index: int) -> DataFrame:
        def generate_seeds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, texts in iter_document_chunks(batches):
                hashes, offsets = texts.words().shingles(seed_words)
                seed_indices = np.flatnonzero(hashes % _NUM_PASSES == pass_index)
                doc_indices = get_segment_ids(
                    np.diff(np.searchsorted(seed_indices, offsets))
                )
                seeds = np.empty(len(seed_indices), _SEED_DTYPE)
                seeds["seed"], seeds["position"] = (
                    hashes[seed_indices],
                    seed_indices - offsets[doc_indices],
                )
                seeds["doc_id"] = rows["doc_id"].to_numpy()[doc_indices]
                yield to_blobs(seeds, seeds["seed"] // _NUM_PASSES % buckets)

        matches = (
            docs.mapInArrow(generate_seeds, RECORD_BLOB_SCHEMA)
            .groupBy("bucket")
            .applyInArrow(match_bucket, RECORD_BLOB_SCHEMA)
        )
        return materialize(
            matches.groupBy("bucket").applyInArrow(
                _compress_matches, RECORD_BLOB_SCHEMA
            )
        )

    compressed_matches = reduce(
        DataFrame.unionByName, map(run_pass, range(_NUM_PASSES))
    )
    return compressed_matches.groupBy("bucket").applyInArrow(
        _merge_matches_into_runs, RECORD_BLOB_SCHEMA
    )


def _match_seeds(seeds: np.ndarray) -> np.ndarray:
    """For seeds shared by multiple documents, match each later occurrence to the first one."""
    order = np.argsort(seeds["seed"])
    counts = np.diff(run_starts(seeds["seed"][order]), append=len(seeds))
    seeds = seeds.take(order[np.repeat(counts > 1, counts)])
    counts = counts[counts > 1]
    starts = offsets_of(counts)[:-1]

    def reduce_by_seed(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(reducer.reduceat(values, starts), counts)

    doc_ids = seeds["doc_id"]
    positions = seeds["position"]
    source_ids = reduce_by_seed(np.minimum, doc_ids)
    source_positions = reduce_by_seed(
        np.minimum, np.where(doc_ids == source_ids, positions, np.iinfo(np.int32).max)
    )
    matches = np.empty(len(seeds), _MATCH_DTYPE)
    matches["doc_id"], matches["position"] = doc_ids, positions
    matches["source_id"], matches["diagonal"] = source_ids, source_positions - positions
    is_shared = reduce_by_seed(np.maximum, doc_ids) > source_ids
    return matches.compress(
        is_shared & ((doc_ids > source_ids) | (positions > source_positions))
    )


def _sort_by_position(matches: np.ndarray) -> np.ndarray:
    doc_indices = np.unique(matches["doc_id"], return_inverse=True)[1]
    return matches.take(np.argsort(doc_indices << 32 | matches["position"]))


def _compress_matches(parcels: pa.Table) -> pa.Table:
    """Sort and compress matches. Adjacent matches in a passage barely differ, so take a byte each."""
    matches = _sort_by_position(from_blobs(parcels, _MATCH_DTYPE))
    return to_compressed_blobs(matches, matches["doc_id"], parcels["bucket"][0])


def _merge_matches_into_runs(packs: pa.Table) -> pa.Table:
    matches = _sort_by_position(from_compressed_blobs(packs, _MATCH_DTYPE))
    island_keys = matches["position"] - np.arange(len(matches))
    run_offsets = run_starts(
        matches["doc_id"], matches["source_id"], matches["diagonal"], island_keys
    )
    runs = np.empty(len(run_offsets), RUN_DTYPE)
    runs[list(_MATCH_DTYPE.names)] = matches.take(run_offsets)
    runs["seeds"] = np.diff(run_offsets, append=len(matches))
    return to_compressed_blobs(runs, runs["doc_id"], packs["bucket"][0])

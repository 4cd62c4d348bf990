"""Split seed matches into phrases: consecutive seeds that always occur together.

A first occurrence is split wherever one of its matches starts or ends, and its matches are split at
the same boundaries. Each document bucket sends its matched spans to the source buckets and receives
the boundaries inside those spans. This avoids collecting all matches of a heavily duplicated text
in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offerlake.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    get_segment_ids,
    concat_ranges,
    run_starts,
    to_binary,
)
from offerlake.llm.parcels import (
    RECORD_BLOB_SCHEMA,
    from_compressed_blobs,
    from_blobs,
    to_blobs,
)
from offerlake.llm.seeds import RUN_DTYPE, assign_buckets, iter_matched_runs

PHRASE_DTYPE = np.dtype(
    [("phrase", "<i8"), ("position", "<i4"), ("seeds", "<i4"), ("earlier", "?")]
)

# A span of source seeds and the bucket it applies to. A span with zero seeds marks a boundary.
_SOURCE_SPAN_DTYPE = np.dtype(
    [("source_id", "<i8"), ("start", "<i4"), ("seeds", "<i4"), ("bucket", "<i4")]
)


def find_shared_phrases(matches: DataFrame, num_buckets: int) -> DataFrame:
    """Return the shared ``phrases`` of each ``doc_id`` as ``PHRASE_DTYPE``, sorted by position."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in iter_matched_runs(batches):
            spans = np.empty(len(runs), _SOURCE_SPAN_DTYPE)
            spans["source_id"], spans["seeds"] = runs["source_id"], runs["seeds"]
            spans["start"] = runs["position"] + runs["diagonal"]
            spans["bucket"] = assign_buckets(runs["doc_id"], num_buckets)
            spans = spans.take(
                np.lexsort((spans["seeds"], spans["start"], spans["source_id"]))
            )
            spans = spans.take(
                run_starts(*(spans[name] for name in _SOURCE_SPAN_DTYPE.names))
            )
            yield to_blobs(spans, assign_buckets(spans["source_id"], num_buckets))

    requests = matches.mapInArrow(build_requests, RECORD_BLOB_SCHEMA).groupBy("bucket")
    responses = requests.applyInArrow(
        _compute_phrase_boundaries, RECORD_BLOB_SCHEMA
    ).groupBy("bucket")
    cogrouped = matches.groupBy("bucket").cogroup(responses)
    return cogrouped.applyInArrow(_split_into_phrases, "doc_id bigint, phrases binary")


def _compute_phrase_boundaries(parcels: pa.Table) -> pa.Table:
    """Return this bucket's source phrases and the boundaries in each requesting bucket's spans."""
    spans = from_blobs(parcels, _SOURCE_SPAN_DTYPE)
    source_ids, source_indices = np.unique(spans["source_id"], return_inverse=True)
    starts = source_indices << 32 | spans["start"]
    boundaries, inverse = np.unique(
        np.append(starts, starts + spans["seeds"]), return_inverse=True
    )
    start_idx, end_idx = np.split(inverse, 2)
    phrase_starts = np.flatnonzero(
        np.cumsum(
            np.bincount(start_idx, minlength=len(boundaries)) - np.bincount(end_idx)
        )
    )

    is_split = end_idx - start_idx > 1
    bucket_prefixes = spans["bucket"][is_split].astype(np.int64) << 32
    interior_keys = _union_ranges(
        bucket_prefixes + start_idx[is_split] + 1, bucket_prefixes + end_idx[is_split]
    )

    response_keys = boundaries[np.append(phrase_starts, interior_keys & 0xFFFFFFFF)]
    responses = np.zeros(len(response_keys), _SOURCE_SPAN_DTYPE)
    responses["source_id"], responses["start"] = (
        source_ids[response_keys >> 32],
        response_keys & 0xFFFFFFFF,
    )
    responses["seeds"][: len(phrase_starts)] = np.diff(boundaries)[phrase_starts]
    responses["bucket"][: len(phrase_starts)] = parcels["bucket"][0].as_py()
    responses["bucket"][len(phrase_starts) :] = interior_keys >> 32
    return pa.table(to_blobs(responses, responses["bucket"]))


def _union_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the distinct integers covered by the given ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    return concat_ranges(starts, ends - starts)


def _split_into_phrases(packs: pa.Table, parcels: pa.Table) -> pa.Table:
    """Build per-document phrases from a bucket's matches and the boundaries it received."""
    responses = from_blobs(parcels, _SOURCE_SPAN_DTYPE)
    source_runs = np.zeros(len(responses), RUN_DTYPE)
    source_runs["doc_id"] = source_runs["source_id"] = responses["source_id"]
    source_runs["position"], source_runs["seeds"] = (
        responses["start"],
        responses["seeds"],
    )
    runs = np.append(from_compressed_blobs(packs, RUN_DTYPE), source_runs)

    source_indices = np.unique(runs["source_id"], return_inverse=True)[1]
    starts = (source_indices << 32) + runs["position"] + runs["diagonal"]
    boundaries, inverse = np.unique(
        np.append(starts, starts + runs["seeds"]), return_inverse=True
    )
    start_idx, end_idx = np.split(inverse, 2)
    phrase_idx = concat_ranges(start_idx, end_idx - start_idx)
    runs = runs.take(get_segment_ids(end_idx - start_idx))
    source_positions = boundaries[phrase_idx] & 0xFFFFFFFF

    phrases = np.empty(len(phrase_idx), PHRASE_DTYPE)
    source_keys = mix64(runs["source_id"].astype(np.uint64) + GOLDEN_GAMMA)
    phrases["phrase"] = mix64(source_keys + source_positions.view(np.uint64)).view(
        np.int64
    )
    phrases["position"], phrases["seeds"] = (
        source_positions - runs["diagonal"],
        np.diff(boundaries)[phrase_idx],
    )
    phrases["earlier"] = runs["source_id"] < runs["doc_id"]
    order = np.lexsort((phrases["position"], runs["doc_id"]))
    offsets = np.append(run_starts(doc_ids := runs["doc_id"][order]), len(order))
    phrase_blobs = to_binary(phrases.take(order), offsets)
    return pa.table({"doc_id": doc_ids[offsets[:-1]], "phrases": phrase_blobs})

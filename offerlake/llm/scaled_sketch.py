"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash range.

Shingles are sampled independently of the document they appear in (FracMinHash; Irber et al., 2022).
As a result, a sketch grows with its text, the sketch of a union is the union of the sketches, and
the containment of a short text in a much longer one can be estimated without bias.

A sketch is a struct holding a ``threshold`` and all ``hashes`` below it, sorted ascending. A very
short text may have no hashes below the fixed fraction, so its threshold is raised to include some.
Two sketches are compared below the lower of their thresholds, where both are complete.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    array_join,
    array_position,
    array_union,
    arrow_udf,
    coalesce,
    concat,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
)

from offerlake.functions.text import as_column
from offerlake.llm.texts import iter_text_chunks

_HASH_RANGE = 1 << 62
_SKETCH_TYPE = pa.struct({"threshold": pa.int64(), "hashes": pa.list_(pa.int64())})


def sketch(
    text: Column | str, *, scale: int = 8, shingle_words: int = 5, least_hashes: int = 8
) -> Column:
    """Compute a sketch of each full text, sampling one in ``scale`` of its distinct word shingles.

    If fewer than ``least_hashes`` are sampled, the next smallest hashes are added. ASCII case and
    whitespace differences are ignored. A text shorter than a shingle counts as one shingle. Only
    texts without words, including nulls, have no hashes.
    """
    threshold = _threshold_for_scale(scale)

    @arrow_udf("struct<threshold: bigint, hashes: array<bigint>>")
    def scaled_sketch(column: pa.Array) -> pa.Array:
        sketches = []
        for _, texts in iter_text_chunks(column):
            hashes, offsets = texts.words().shingles(shingle_words)
            hashes_by_text = np.split((hashes >> 2).view(np.int64), offsets[1:-1])
            sketches += (
                _select_hashes(text_hashes, threshold, least_hashes)
                for text_hashes in hashes_by_text
            )
        return pa.array(sketches, _SKETCH_TYPE)

    return scaled_sketch(text)


def sketch_documents(docs: DataFrame, **options: int) -> DataFrame:
    """Return ``doc_id`` and ``sketch`` for every row, including duplicates and null ids.

    Extra columns are ignored. Empty input produces an empty result.
    """
    return docs.select("doc_id", sketch("text", **options).alias("sketch"))


def merge_sketches(left: Column | str, right: Column | str) -> Column:
    """Return the sketch of the union of two texts' shingles."""
    left, right = as_column(left), as_column(right)
    union = sort_array(array_union(left["hashes"], right["hashes"]))
    return _truncate_sketch(union, least(left["threshold"], right["threshold"]))


def downsample_sketch(sketch_col: Column | str, scale: int) -> Column:
    """Downsample a sketch to the hashes retained at a larger ``scale``."""
    sketch_col = as_column(sketch_col)
    return _truncate_sketch(
        sketch_col["hashes"],
        least(sketch_col["threshold"], lit(_threshold_for_scale(scale))),
    )


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``; null if none are comparable."""
    query_count, _, shared_count = _comparable_counts(query, reference)
    return try_divide(shared_count, query_count)


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts; return 1 if neither has words."""
    left_count, right_count, shared_count = _comparable_counts(left, right)
    return coalesce(
        try_divide(shared_count, left_count + right_count - shared_count), lit(1.0)
    )


def format_sketch(sketch_col: Column | str) -> Column:
    """Format a sketch as ``[hashes]<threshold`` in hexadecimal."""
    sketch_col = as_column(sketch_col)
    hashes = array_join(transform(sketch_col["hashes"], F.hex), " ")
    return concat(lit("["), hashes, lit("]<"), F.hex(sketch_col["threshold"]))


def _threshold_for_scale(scale: int) -> int:
    if scale < 1:
        raise ValueError("The scale must be at least 1.")
    return _HASH_RANGE // scale


def _select_hashes(
    hashes: np.ndarray, threshold: int, min_hashes: int
) -> tuple[int, np.ndarray]:
    sampled = np.unique(hashes[hashes < threshold])
    if len(sampled) >= min_hashes:
        return threshold, sampled
    distinct = np.unique(hashes)
    return (
        distinct[min_hashes] if len(distinct) > min_hashes else _HASH_RANGE
    ), distinct[:min_hashes]


def _comparable_counts(
    left: Column | str, right: Column | str
) -> tuple[Column, Column, Column]:
    """Count the hashes below both thresholds in ``left``, ``right`` and their intersection."""
    left, right = as_column(left), as_column(right)
    threshold = least(left["threshold"], right["threshold"])
    left_hashes = left["hashes"]
    right_hashes = right["hashes"]
    shared_count = size(array_intersect(left_hashes, right_hashes))
    return (
        _count_below(left_hashes, threshold),
        _count_below(right_hashes, threshold),
        shared_count,
    )


def _truncate_sketch(hashes: Column, threshold: Column) -> Column:
    truncated_hashes = F.slice(hashes, 1, _count_below(hashes, threshold))
    return struct(threshold.alias("threshold"), truncated_hashes.alias("hashes"))


def _count_below(hashes: Column, threshold: Column) -> Column:
    # Avoid F.filter because Spark rejects lambdas that reference the result of a Python UDF.
    sorted_hashes = sort_array(array_append(hashes, threshold))
    return array_position(sorted_hashes, threshold).cast("int") - 1

"""Near-duplicate detection using DartMinHash signatures and LSH banding.

Two documents are linked if they share an LSH bucket and the Jaccard similarity of their word
shingles, weighted by frequency, meets the threshold. A class is a connected component of these
links. Every pair in a bucket is accounted for without enumerating all pairs:

1. Exact duplicates are reduced to one document before the join on buckets.
2. Each bucket member is compared with the bucket's representative (its lowest ID), which merges
   large groups in linear time.
3. Members still in different classes are assigned to tiles of bounded size and compared by matrix
   multiplication. Comparisons within a bucket's largest class are skipped.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from offerlake.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    get_segment_ids,
    concat_ranges,
    run_starts,
)
from offerlake.llm.corpus import select_id_and_text, materialize, deduplicate_by_doc_id
from offerlake.llm.dart_minhash import dart_signatures
from offerlake.llm.key_filter import KeyFilter
from offerlake.llm.texts import Texts, iter_document_chunks
from offerlake.operators.graphs import connected_components
from offerlake.operators.joins import broadcast_if_small, join_skewed
from offerlake.workspace import self_cleaning

_SIGNATURE_CHUNK_BYTES = 1 << 18
_SHINGLES_PER_BLOCK = 500_000
_MAX_MATRIX_CELLS = 1 << 22


@self_cleaning
def near_duplicate_classes(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    band_size: int = 5,
    block_docs: int = 512,
) -> DataFrame:
    """Return each ``doc_id``, its ``class_id`` (the lowest ID in its class) and ``is_duplicate``.

    With the default bands, the false negative rate is 1 in 20,000 for a pair exactly at the
    threshold and negligible at 0.9. ``block_docs`` sets the tile size without affecting the result.

    Matching ignores ASCII case and whitespace type. A text shorter than a shingle counts as one
    shingle, and all texts without words, including nulls, form one class. Input rows are
    deduplicated with ``deduplicate_by_doc_id`` and other columns are ignored. Empty input returns
    an empty DataFrame.
    """
    docs = deduplicate_by_doc_id(select_id_and_text(docs))
    signatures = materialize(_compute_signatures(docs, shingle_words, bands, band_size))
    distinct_docs = materialize(
        signatures.groupBy("digest").agg(
            F.min(struct("doc_id", "size", "buckets")).alias("first")
        )
    ).select("digest", "first.*")
    members = materialize(_find_candidate_buckets(distinct_docs))
    shingles = materialize(
        _build_shingle_sets(docs, KeyFilter.of(members.select("doc_id")), shingle_words)
    )

    non_representatives = members.filter("doc_id != leader")
    classes = members.select("doc_id", col("doc_id").alias("class_id")).distinct()
    classes = _merge_linked_classes(
        classes, _link_to_representatives(non_representatives, shingles, threshold)
    )
    candidates = non_representatives.filter("members > 2").select(
        "bucket", "doc_id", "size"
    )
    tiles = _assign_to_tiles(
        materialize(candidates.join(classes, "doc_id")), shingles, threshold, block_docs
    )
    classes = _merge_linked_classes(
        classes, _find_links_in_tiles(tiles.join(shingles, "doc_id"), threshold)
    )

    min_doc_ids = classes.groupBy("class_id").agg(F.min("doc_id").alias("lowest"))
    labeled_docs = join_skewed(
        classes, min_doc_ids, ["class_id"], "inner", spread_by="doc_id"
    )
    class_by_digest = distinct_docs.join(labeled_docs, "doc_id", "left").select(
        "digest", coalesce("lowest", "doc_id").alias("class_id")
    )
    doc_digests = signatures.select("doc_id", "digest")
    return join_skewed(
        doc_digests, class_by_digest, ["digest"], "inner", spread_by="doc_id"
    ).select(
        "doc_id", "class_id", (col("doc_id") != col("class_id")).alias("is_duplicate")
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep the lowest-ID document, with all columns, of each class from ``near_duplicate_classes``.

    Texts are shuffled only if there are too many duplicate IDs to broadcast.
    """
    docs = deduplicate_by_doc_id(docs)
    classes = near_duplicate_classes(docs, **options)
    duplicates = broadcast_if_small(classes.filter("is_duplicate").select("doc_id"))
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _sorted_shingles(
    texts: Texts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return shingle hashes sorted per text, text offsets, and where runs of equal hashes start."""
    hashes, offsets = texts.words().shingles(shingle_words)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    return hashes, offsets, run_starts(hashes, get_segment_ids(np.diff(offsets)))


def _compute_signatures(
    docs: DataFrame, shingle_words: int, bands: int, band_size: int
) -> DataFrame:
    """Compute each document's shingle count, shingle ``digest`` and LSH bucket for each band."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_document_chunks(batches, _SIGNATURE_CHUNK_BYTES):
            hashes, offsets, first_indices = _sorted_shingles(texts, shingle_words)
            weights = np.diff(first_indices, append=len(hashes))
            bounds = np.searchsorted(first_indices, offsets)
            signatures = dart_signatures(
                hashes[first_indices], weights, bounds, bands * band_size
            )
            buckets = (
                signatures.reshape(-1, bands, band_size).sum(axis=2).view(np.int64)
            )
            buckets = (buckets + np.arange(bands)).ravel()
            band_offsets = np.arange(len(texts) + 1, dtype=np.int32) * bands
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "digest": list(
                        map(xxhash.xxh3_128_digest, np.split(hashes, offsets[1:-1]))
                    ),
                    "size": np.diff(offsets),
                    "buckets": pa.ListArray.from_arrays(band_offsets, buckets),
                }
            )

    return docs.mapInArrow(
        compute_batch_signatures,
        "doc_id bigint, digest binary, size bigint, buckets array<bigint>",
    )


def _find_candidate_buckets(distinct_docs: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, with each bucket's lowest ID and member count."""
    entries = distinct_docs.select("doc_id", "size", explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), count("*").alias("members"))
        .filter("members > 1")
    )
    return join_skewed(entries, shared_buckets, ["bucket"], "inner", spread_by="doc_id")


def _build_shingle_sets(
    docs: DataFrame, doc_id_filter: KeyFilter, shingle_words: int
) -> DataFrame:
    """Build shingle sets with repeats numbered, so that set Jaccard equals weighted Jaccard."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filtered = (
            batch.filter(doc_id_filter.may_hold(batch["doc_id"].to_numpy()))
            for batch in batches
        )
        for rows, texts in iter_document_chunks(filtered):
            hashes, offsets, first_indices = _sorted_shingles(texts, shingle_words)
            repeat_indices = concat_ranges(
                0, np.diff(first_indices, append=len(hashes))
            ).view(np.uint64)
            occurrence_hashes = mix64(hashes + repeat_indices * GOLDEN_GAMMA).view(
                np.int64
            )
            shingle_sets = pa.ListArray.from_arrays(
                offsets.astype(np.int32), occurrence_hashes
            )
            yield pa.record_batch({"doc_id": rows["doc_id"], "shingles": shingle_sets})

    return docs.mapInArrow(shingle_batches, "doc_id bigint, shingles array<bigint>")


def _link_to_representatives(
    members: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    pairs = materialize(members.select("doc_id", "leader").distinct())
    representatives = shingles.toDF("leader", "theirs")
    joined = join_skewed(
        pairs, representatives, ["leader"], "inner", spread_by="doc_id"
    )
    # A smaller union means higher similarity, and its size takes one pass over both sets to compute.
    total_size = size("shingles") + size("theirs")
    union = array_union("shingles", "theirs")
    is_similar = size(union) <= total_size / (1 + threshold) + 1e-9
    links = joined.join(shingles, "doc_id").filter(is_similar)
    return links.select(col("doc_id").alias("source"), col("leader").alias("target"))


def _merge_linked_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the classes connected by ``links`` and return each document's updated class."""
    links = materialize(links)
    if links.isEmpty():
        return classes
    components = connected_components(links).toDF("class_id", "merged")
    joined = join_skewed(classes, components, ["class_id"], "left", spread_by="doc_id")
    return materialize(
        joined.select("doc_id", coalesce("merged", "class_id").alias("class_id"))
    )


def _plan_bucket_blocks(candidates: DataFrame, block_docs: int) -> DataFrame:
    """Find each multi-class bucket's largest class and the block counts for it and for the rest."""

    def count_blocks(docs: Column, shingles: Column) -> Column:
        return ceil(greatest(docs / block_docs, shingles / _SHINGLES_PER_BLOCK))

    num_docs = col("docs")
    num_shingles = col("size")
    bucket_stats = (
        candidates.groupBy("bucket", "class_id")
        .agg(count("*").alias("docs"), F.sum("size").alias("size"))
        .groupBy("bucket")
        .agg(
            F.max(struct(num_docs, num_shingles, "class_id")).alias("main"),
            F.sum(num_docs).alias("docs"),
            F.sum(num_shingles).alias("size"),
        )
    )
    main_docs = col("main.docs")
    main_shingles = col("main.size")
    block_plan = bucket_stats.filter(num_docs > main_docs).select(
        "bucket",
        col("main.class_id").alias("main_class"),
        count_blocks(num_docs - main_docs, num_shingles - main_shingles).alias(
            "rest_blocks"
        ),
        when(
            count_blocks(num_docs, num_shingles) > 1,
            count_blocks(main_docs, main_shingles),
        )
        .otherwise(0)
        .alias("main_blocks"),
    )
    return materialize(block_plan)


def _assign_to_tiles(
    candidates: DataFrame, shingles: DataFrame, threshold: float, block_docs: int
) -> DataFrame:
    """Assign bucket members to the tiles (pairs of blocks) in which they must be compared."""
    block_plan = _plan_bucket_blocks(candidates, block_docs)
    large_buckets = block_plan.filter("rest_blocks > 1").select("bucket")
    if not large_buckets.isEmpty():
        members = join_skewed(
            candidates, large_buckets, ["bucket"], "left_semi", spread_by="doc_id"
        )
        unmatchable = members.join(
            _find_unmatchable_docs(members, shingles, threshold), "doc_id", "left_semi"
        )
        candidates = materialize(
            candidates.join(unmatchable, ["bucket", "doc_id"], "left_anti")
        )
        block_plan = _plan_bucket_blocks(candidates, block_docs)

    rest_blocks = col("rest_blocks")
    main_blocks = col("main_blocks")
    in_main = (col("class_id") == col("main_class")) & (main_blocks > 0)
    doc_hash = xxhash64("doc_id")
    block = when(in_main, rest_blocks + pmod(doc_hash, main_blocks)).otherwise(
        pmod(doc_hash, rest_blocks)
    )
    other_blocks = sequence(
        lit(0), when(in_main, rest_blocks).otherwise(rest_blocks + main_blocks) - 1
    )
    joined = join_skewed(
        candidates, block_plan, ["bucket"], "inner", spread_by="doc_id"
    )
    return joined.withColumn("other", explode(other_blocks)).select(
        "bucket",
        least(block, "other").alias("row"),
        greatest(block, "other").alias("column"),
        "doc_id",
        "class_id",
    )


def _find_unmatchable_docs(
    candidates: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    """Find documents with too many unshared shingles to match any other in ``candidates``.

    This applies to most members of the large buckets caused by shared boilerplate or passages.
    """
    return (
        shingles.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
        .select(
            "doc_id",
            size("shingles").alias("size"),
            explode("shingles").alias("shingle"),
        )
        .groupBy("shingle")
        .agg(
            count("*").alias("uses"),
            *(F.min(name).alias(name) for name in ("doc_id", "size")),
        )
        .filter("uses = 1")
        .groupBy("doc_id", "size")
        .count()
        .filter((col("size") - col("count")) / col("size") < threshold)
    )


def _find_links_in_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return only the links between classes needed to connect all similar documents in each tile."""

    def find_tile_links(tile: pa.Table) -> pa.Table:
        is_similar = _pairwise_jaccard(tile["shingles"].combine_chunks()) >= threshold
        labels = class_ids = tile["class_id"].to_numpy()
        while (
            labels
            != (new_labels := np.where(is_similar, labels, labels[:, None]).min(axis=1))
        ).any():
            labels = new_labels
        changed = class_ids != labels
        return pa.table({"source": class_ids[changed], "target": labels[changed]})

    by_tile = tiles.groupBy("bucket", "row", "column")
    return by_tile.applyInArrow(
        find_tile_links, "source bigint, target bigint"
    ).distinct()


def _pairwise_jaccard(sets: pa.ListArray) -> np.ndarray:
    """Compute the Jaccard matrix from shared elements only. The diagonal is not meaningful."""
    sizes = sets.value_lengths().to_numpy()
    _, element_ids, counts = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts[element_ids] > 1
    rows = get_segment_ids(sizes)[is_shared]
    columns = np.cumsum(counts > 1)[element_ids[is_shared]] - 1
    intersections = np.zeros((len(sizes), len(sizes)))
    num_columns = np.count_nonzero(counts > 1)
    step = max(1, _MAX_MATRIX_CELLS // len(sizes))
    for start in range(0, num_columns, step):
        in_chunk = (start <= columns) & (columns < start + step)
        incidence = np.zeros((len(sizes), min(step, num_columns - start)), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += incidence @ incidence.T
    return intersections / (sizes[:, None] + sizes - intersections)

"""Detect and remove passages that are exact or near duplicates of text in an earlier document.

1. Use every word n-gram as a seed. Seeds are short enough that every passage shares one with its
   source.
2. Join each seed to its first occurrence in the corpus, so a passage found in a million documents
   produces a million matches rather than one per pair of documents.
3. Chain the collinear matches of each document pair. Repetitive regions, where a few words repeat
   many times, are matched seed by seed instead.
4. Fetch and align the words around each chain to find the passage boundaries. Retry with a larger
   excerpt whenever an alignment reaches the edge of the current one.
5. Align the remaining candidate regions against other occurrences of their seeds.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    element_at,
    greatest,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from offerlake.llm.arrays import run_starts
from offerlake.llm.chaining import (
    Alignment,
    ExcerptTooShortError,
    Run,
    align_chain,
    align_region,
    build_collinear_chains,
)
from offerlake.llm.corpus import select_id_and_text, materialize, deduplicate_by_doc_id
from offerlake.llm.hashed_words import WORD_BYTES, get_word_hashes, slice_words
from offerlake.llm.other_sources import may_cover_more, with_other_sources
from offerlake.llm.phrases import find_shared_phrases
from offerlake.llm.seeds import (
    get_bucket_count,
    first_matches,
    iter_matched_runs,
    get_seed_length,
)
from offerlake.llm.texts import Texts, to_utf8_bytes
from offerlake.operators.joins import join_skewed
from offerlake.session import get_shuffle_partitions
from offerlake.workspace import self_cleaning

# Each retry rescans the texts, so grow the margin aggressively when an excerpt is too short.
_MARGIN_GROWTH = 128
_SPAN_COLUMNS = ("doc_id", "start", "end")
_SOURCE_COLUMNS = ("source_id", "source_start", "source_end", "edits")
_PASSAGE_COLUMNS = _SPAN_COLUMNS + _SOURCE_COLUMNS
# A row with non-null spans is a region that still needs seed matching; its runs mark the bounds.
_LIST_FIELDS = {
    "runs": pa.list_(pa.list_(pa.int32())),
    "spans": pa.list_(pa.list_(pa.int64())),
}
_CHAIN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "source_id": pa.int64()} | _LIST_FIELDS
)


@self_cleaning
def find_repeated_passages(
    docs: DataFrame, *, min_words: int = 50, identity: float = 0.8
) -> DataFrame:
    """Return one row per passage in a ``doc_id`` that duplicates text from a lower ``source_id``.

    ``start``, ``end``, ``source_start`` and ``source_end`` are word offsets. Words are split on
    ASCII whitespace, with A-Z lowercased. A passage has at least ``min_words`` words, and its
    ``edits`` leave at least the fraction ``identity`` of them unchanged. Every exact duplicate of
    that length is covered. A near duplicate always shares a seed with its source, and ends where
    edits start to outweigh matching words. Each span is reported with the earliest source found;
    different spans may overlap.

    Null and empty texts have no passages, and repeats within a single document are not reported.
    Input rows are deduplicated with ``deduplicate_by_doc_id`` and extra columns are ignored. Empty
    input produces an empty result.
    """
    if min_words < 1 or not 0 < identity <= 1:
        raise ValueError(
            "A passage needs a word at least, and an identity above 0 and up to 1."
        )
    docs = deduplicate_by_doc_id(select_id_and_text(docs))

    def align_chains(chains: DataFrame, texts: DataFrame) -> DataFrame:
        return _aligned(chains, texts, min_words, identity)

    seed_words = get_seed_length(min_words, identity)
    num_buckets = get_bucket_count(docs)
    matches = first_matches(docs, seed_words, num_buckets)
    passages = align_chains(
        materialize(_build_chains(matches, seed_words, min_words, identity)), docs
    )
    phrases = materialize(find_shared_phrases(matches, num_buckets))
    passages = with_other_sources(
        passages, phrases, docs, align_chains, min_words, identity
    )
    by_span = passages.groupBy(*_SPAN_COLUMNS)
    return by_span.agg(F.min(struct(*_SOURCE_COLUMNS)).alias("source")).select(
        *_SPAN_COLUMNS, "source.*"
    )


def remove_repeated_passages(docs: DataFrame, **options: float) -> DataFrame:
    """Remove the passages found by ``find_repeated_passages``, keeping first occurrences.

    Returns ``doc_id``, the remaining ``text``, the removed word count ``n_removed``, and the
    ``passages``. Trailing whitespace is removed with each passage. Texts without passages,
    including nulls, are unchanged.
    """
    docs = deduplicate_by_doc_id(select_id_and_text(docs))
    sorted_passages = sort_array(collect_list(struct(*_PASSAGE_COLUMNS[1:]))).alias(
        "passages"
    )
    passages_by_doc = (
        find_repeated_passages(docs, **options).groupBy("doc_id").agg(sorted_passages)
    )

    @arrow_udf("struct<text: string, n_removed: bigint>")
    def strip_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
        rows = [
            _remove_passages(*row)
            for row in zip(to_utf8_bytes(texts), passages.to_pylist())
        ]
        return pa.array(rows, pa.struct({"text": pa.string(), "n_removed": pa.int64()}))

    affected_text = when(col("passages").isNotNull(), col("text"))
    joined = docs.join(passages_by_doc.hint("shuffle_hash"), "doc_id", "left")
    return joined.withColumn("cut", strip_passages(affected_text, "passages")).select(
        "doc_id",
        coalesce("cut.text", "text").alias("text"),
        col("cut.n_removed").alias("n_removed"),
        coalesce("passages", array()).alias("passages"),
    )


def _build_chains(
    matches: DataFrame, seed_words: int, min_words: int, identity: float
) -> DataFrame:
    """Return the chains and repetitive regions spanning at least ``min_words``, as ``runs``."""

    def chain_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matched in iter_matched_runs(batches):
            matched = matched.take(
                np.lexsort((matched["source_id"], matched["doc_id"]))
            )
            doc_ids, source_ids, starts = (
                matched["doc_id"],
                matched["source_id"],
                matched["position"],
            )
            lengths = matched["seeds"] + seed_words - 1
            pair_offsets = run_starts(doc_ids, source_ids)
            is_long_enough = (
                np.maximum.reduceat(starts + lengths, pair_offsets)
                - starts[pair_offsets]
                >= min_words
            )
            source_starts = starts + matched["diagonal"]
            source_ends = np.maximum.reduceat(source_starts + lengths, pair_offsets)
            is_long_enough &= (
                source_ends - np.minimum.reduceat(source_starts, pair_offsets)
                > seed_words
            )
            keep_mask = np.repeat(
                is_long_enough, np.diff(pair_offsets, append=len(matched))
            ) & (source_ids < doc_ids)
            columns = (
                column[keep_mask]
                for column in (doc_ids, source_ids, starts, source_starts, lengths)
            )
            by_pair = groupby(
                zip(*(column.tolist() for column in columns)), itemgetter(0, 1)
            )
            chains = [
                {"doc_id": doc_id, "source_id": source_id, "runs": runs}
                for (doc_id, source_id), rows in by_pair
                for runs in build_collinear_chains([Run(*row[2:]) for row in rows])
                if runs[-1].start + runs[-1].length - runs[0].start >= min_words
            ]
            chains += _find_repetitive_regions(matched, seed_words, min_words, identity)
            yield pa.RecordBatch.from_pylist(chains, _CHAIN_SCHEMA)

    return matches.mapInArrow(chain_matches, from_arrow_schema(_CHAIN_SCHEMA))


def _find_repetitive_regions(
    runs: np.ndarray, seed_words: int, min_words: int, identity: float
) -> Iterator[dict]:
    """Yield regions whose runs repeatedly match the same source words.

    ``runs`` must be sorted by document and source. Every repetition matches the first one in the
    source, so chaining cannot tell how far the region extends there. If left unresolved, each copy
    would look up every pair of its phrases, and the number of phrases grows with each edited copy.
    """
    starts = runs["position"]
    seed_counts = runs["seeds"]
    source_positions = runs["position"] + runs["diagonal"]
    gaps = np.append(0, starts[1:] - (starts + seed_counts)[:-1])
    region_offsets = run_starts(
        runs["doc_id"], runs["source_id"], np.cumsum(gaps >= min_words)
    )
    periods = np.append(
        0,
        -np.diff(runs["diagonal"])
        * (source_positions[1:] < (source_positions + seed_counts)[:-1]),
    )
    periods[region_offsets] = 0
    # A single repeated word is just one phrase, and a period of min_words or more forms a chain.
    periods *= (seed_counts > 1) & (periods > 1) & (periods < min_words)

    sizes = (
        np.maximum.reduceat(starts + seed_counts, region_offsets)
        + seed_words
        - 1
        - starts[region_offsets]
    )
    source_starts = np.minimum.reduceat(source_positions, region_offsets)
    source_ends = source_starts + np.ceil(sizes * (2 - identity)).astype(int)
    doc_ids = runs["doc_id"][region_offsets]
    source_ids = runs["source_id"][region_offsets]
    keep_mask = 2 * np.add.reduceat(periods, region_offsets) >= np.add.reduceat(
        seed_counts, region_offsets
    )
    keep_mask &= (sizes >= min_words) & (source_ids < doc_ids)
    columns = (
        doc_ids,
        source_ids,
        starts[region_offsets],
        sizes,
        source_starts,
        source_ends,
    )
    for doc_id, source_id, start, size, low, high in zip(
        *(column[keep_mask].tolist() for column in columns)
    ):
        bounds = [Run(start, low, 0), Run(start + size, high, 0)]
        yield {"doc_id": doc_id, "source_id": source_id, "runs": bounds, "spans": []}


def _with_words(chains: DataFrame, docs: DataFrame, margin: int) -> DataFrame:
    """Attach both documents' word hashes to each chain, with up to ``margin`` words of context."""

    def build_request(side: int, id_column: str) -> Column:
        first = element_at("runs", 1)
        last = element_at("runs", -1)
        start = greatest(first[side] - margin, lit(0))
        size = last[side] + last[2] + margin - start
        fields = {
            "side": lit(side),
            "owner": col(id_column),
            "skipped": start,
            "size": size,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    requests = chains.select(
        "*", inline(array(build_request(0, "doc_id"), build_request(1, "source_id")))
    )
    word_hashes = get_word_hashes(docs, requests.select("owner")).withColumnRenamed(
        "doc_id", "owner"
    )
    words = slice_words(col("skipped"), col("size"))
    has_more = octet_length("words") > (col("skipped") + col("size")) * WORD_BYTES
    fields = "side", "skipped", has_more.alias("goes_on"), words.alias("words")
    excerpts = collect_list(struct(*fields))
    return (
        join_skewed(requests, word_hashes, ["owner"], "inner", spread_by="doc_id")
        .repartition(get_shuffle_partitions(docs.sparkSession), "doc_id", "source_id")
        .groupBy(*_CHAIN_SCHEMA.names)
        .agg(sort_array(excerpts).alias("excerpts"))
    )


def _aligned(
    chains: DataFrame, docs: DataFrame, min_words: int, identity: float
) -> DataFrame:
    """Align chains into passages, retrying with a wider margin when an excerpt is too short."""
    schema = pa.schema(dict.fromkeys(_PASSAGE_COLUMNS, pa.int64()) | _LIST_FIELDS)

    def try_align(chain: dict) -> list[dict]:
        try:
            return [
                dict(zip(_PASSAGE_COLUMNS, row))
                for row in _extract_passages(chain, min_words, identity)
            ]
        except ExcerptTooShortError:
            return [chain]

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for chain in batch.to_pylist() for row in try_align(chain)]
            yield pa.RecordBatch.from_pylist(rows, schema)

    results, margin = [], 4 * min_words
    while not results or not chains.isEmpty():
        rows = materialize(
            _with_words(chains, docs, margin).mapInArrow(
                align_batches, from_arrow_schema(schema)
            )
        )
        results.append(rows.where("runs IS NULL").select(*_PASSAGE_COLUMNS))
        chains = rows.where("runs IS NOT NULL").select(*_CHAIN_SCHEMA.names)
        margin *= _MARGIN_GROWTH
    return reduce(DataFrame.unionByName, results)


def _extract_passages(
    chain: dict, min_words: int, identity: float
) -> Iterator[tuple[int, ...]]:
    doc_offset, source_offset = (excerpt["skipped"] for excerpt in chain["excerpts"])
    # Use memoryviews because alignment takes many long slices and reads only the start of most.
    words, source_words = (
        memoryview(excerpt["words"]).cast("I") for excerpt in chain["excerpts"]
    )
    runs = [
        Run(start - doc_offset, source_start - source_offset, length)
        for start, source_start, length in chain["runs"]
    ]
    truncated_before = doc_offset > 0, source_offset > 0
    truncated_after = tuple(excerpt["goes_on"] for excerpt in chain["excerpts"])

    def align(chain_runs: list[Run]) -> list[Alignment]:
        alignments = align_chain(
            chain_runs, words, source_words, identity, truncated_before, truncated_after
        )
        return [
            alignment
            for alignment in alignments
            if alignment.end - alignment.start >= min_words
        ]

    if chain["spans"] is None:
        passages = align(runs)
    else:
        covered = np.zeros(len(words), bool)
        for start, end in chain["spans"]:
            covered[max(start - doc_offset, 0) : end - doc_offset] = True
        doc_slice, source_slice, _ = map(slice, *runs)
        if not may_cover_more(
            words[doc_slice],
            source_words[source_slice],
            covered[doc_slice],
            min_words,
            identity,
        ):
            return
        alignments = align_region(
            runs, words, source_words, align, get_seed_length(min_words, identity)
        )
        passages = [
            alignment
            for alignment in alignments
            if not covered[alignment.start : alignment.end].all()
        ]
    for passage in passages:
        doc_span = passage.start + doc_offset, passage.end + doc_offset
        source_span = (
            passage.source_start + source_offset,
            passage.source_end + source_offset,
        )
        yield chain["doc_id"], *doc_span, chain[
            "source_id"
        ], *source_span, passage.edits


def _remove_passages(
    text: bytes, passages: list[dict] | None
) -> tuple[str | None, int]:
    """Return the remaining text and removed word count, or ``(None, 0)`` if given no passages."""
    if not passages:
        return None, 0
    word_starts = np.append(Texts.of([text]).words().starts, len(text))
    keep_mask = np.ones(len(text), bool)
    for passage in passages:
        keep_mask[word_starts[passage["start"]] : word_starts[passage["end"]]] = False
    remaining = np.frombuffer(text, np.uint8)[keep_mask].tobytes()
    return remaining.decode(errors="replace"), int(
        np.count_nonzero(~keep_mask[word_starts[:-1]])
    )

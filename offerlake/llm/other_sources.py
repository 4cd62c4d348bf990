"""Find passage sources that chaining on first occurrences misses.

If a passage's seeds first occur in documents that contain only part of it, no chain reaches the
document that contains all of it. The passage is still detectable as an unresolved span: one with
enough previously seen seeds. Its source contains both its opening and closing seeds, a similar
distance apart. Documents with such a pair are therefore searched, earliest first, until the span is
covered or no candidates remain. After the first few, a candidate is searched only if it also
contains enough of the words between the two seeds.

Consecutive seeds that always occur together are treated as one phrase, so a boilerplate sentence
generates no more pairs than a single seed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    dense_rank,
    explode,
    expr,
    inline,
    lead,
    lit,
    struct,
    when,
)

from offerlake.llm.arrays import (
    bounded_slices,
    from_binary,
    mix64,
    offsets_of,
    get_segment_ids,
    concat_ranges,
    run_starts,
)
from offerlake.llm.chaining import ROUNDING_TOLERANCE, Words
from offerlake.llm.common_pairs import (
    SPAN_DTYPE,
    merge_similar_spans,
    find_candidate_sources,
)
from offerlake.llm.corpus import materialize
from offerlake.llm.hashed_words import get_word_hashes, slice_words
from offerlake.llm.key_filter import HashFilter
from offerlake.llm.phrases import PHRASE_DTYPE
from offerlake.llm.seeds import get_seed_length
from offerlake.operators.joins import join_skewed

# Most spans are covered by one of their earliest sources, so start with a few and expand each round.
_FIRST_SOURCES = 4
_SOURCES_GROWTH = 32
_PHRASES_AT_ONCE = 1 << 13
_PAIRS_AT_ONCE = 1 << 18
# start/end bound a pair's occurrences in a document; least/most are their min/max lengths in words.
_PAIRS = "doc_id bigint, pair bigint, start int, end int, least int, most int"
_HOLDER = ("doc_id", "start", "end", "least", "most")
_DOUBTS = f"{_PAIRS}, opening bigint, closing bigint, stretches binary"

Phrases = dict[str, np.ndarray]


def with_other_sources(
    passages: DataFrame,
    phrases: DataFrame,
    docs: DataFrame,
    search: Callable[[DataFrame, DataFrame], DataFrame],
    min_words: int,
    identity: float,
) -> DataFrame:
    """Return ``passages`` plus any that ``search`` finds in the unresolved spans.

    ``search`` receives the candidate regions and the documents' word hashes. Each region has the
    ``doc_id`` and ``source_id`` to compare, two zero-length ``runs`` marking its start and end in
    both documents, and the ``spans`` in it that are already covered.
    """
    pairer = _PhrasePairer(min_words, identity, get_seed_length(min_words, identity))
    # "stretches" is the largest column, and only the few pairs left after the first round need it.
    unresolved = materialize(pairer.doubtful(phrases, passages).drop("stretches"))
    if unresolved.isEmpty():
        return passages
    query_pairs = _aggregate_unresolved_pairs(unresolved)
    sources = materialize(
        _holders(pairer.held(phrases, query_pairs), query_pairs, identity)
    )
    if sources.isEmpty():
        return passages
    words = materialize(get_word_hashes(docs, sources.select("source_id")))

    rank = col("rank")
    max_rank = _FIRST_SOURCES
    excerpts = None
    matches = join_skewed(
        unresolved,
        sources.filter(rank <= max_rank),
        ["pair"],
        "inner",
        spread_by="doc_id",
    )
    while True:
        if not (
            regions := materialize(
                _build_candidate_regions(matches, passages, identity)
            )
        ).isEmpty():
            passages = passages.unionByName(search(regions, words))
        # A document is ranked among the sources of its own pairs, so its rank shows if any remain.
        pending_pairs = sources.filter(rank > max_rank + 1).select(
            "pair", "source.doc_id"
        )
        pending_ids = unresolved.join(
            pending_pairs, ["pair", "doc_id"], "left_semi"
        ).select("doc_id")
        pending_phrases = phrases.join(
            pending_ids.distinct().hint("shuffle_hash"), "doc_id", "left_semi"
        )
        recomputed = pairer.doubtful(pending_phrases, passages)
        unresolved = materialize(
            recomputed.join(pending_pairs, ["pair", "doc_id"], "left_semi")
        )
        if unresolved.isEmpty():
            return passages
        if excerpts is None:
            excerpts = materialize(
                _get_source_excerpts(sources.filter(rank > max_rank), unresolved, words)
            )
        ranks = range(max_rank + 1, max_rank * _SOURCES_GROWTH + 1)
        next_excerpts = excerpts.filter(rank.between(ranks[0], ranks[-1]))
        candidates = find_candidate_sources(unresolved, excerpts, ranks, identity)
        matches = candidates.join(unresolved, "doc_id").join(
            next_excerpts, ["pair", "source_id"]
        )
        max_rank = ranks[-1]


def may_cover_more(
    words: Words, source: Words, covered: np.ndarray, min_words: int, identity: float
) -> bool:
    """Return False if words missing from ``source`` rule out any passage over an uncovered word."""
    seed_length = get_seed_length(min_words, identity)
    sorted_source = np.sort(source)
    missing_counts = offsets_of(
        sorted_source.take(sorted_source.searchsorted(words), mode="clip") != words
    )
    slack = np.arange(len(missing_counts)) * (1 - identity) - missing_counts
    starts = np.flatnonzero(
        missing_counts[seed_length:] == missing_counts[:-seed_length]
    )
    suffix_max = np.append(
        np.maximum.accumulate(slack[starts + seed_length][::-1])[::-1], -np.inf
    )
    min_ends = np.maximum(starts + min_words, _next_marked_index(~covered, starts) + 1)
    max_slack = suffix_max[np.searchsorted(starts + seed_length, min_ends)]
    return bool((max_slack >= slack[starts] - ROUNDING_TOLERANCE).any())


def _aggregate_unresolved_pairs(unresolved: DataFrame) -> DataFrame:
    """Return each ``pair`` with its location in the ``last`` document where it is unresolved."""
    group_keys = "pair", "opening", "closing"
    length_aggs = F.min("least").alias("least"), F.max("most").alias("most")
    by_document = unresolved.repartition("pair").groupBy(*group_keys, "doc_id")
    doc_bounds = by_document.agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *length_aggs
    )
    return doc_bounds.groupBy(*group_keys).agg(
        *length_aggs, F.max(struct(*_HOLDER)).alias("last")
    )


def _holders(held: DataFrame, asked: DataFrame, identity: float) -> DataFrame:
    """Rank every ``source`` of each ``pair``, then drop those that cannot match an unresolved span.

    The last unresolved document is appended after them, so every unresolved document that has a
    source also appears in the result itself.
    """
    pair_window = Window.partitionBy("pair").orderBy("source_id")
    last_entry = struct(col("last").alias("source"), (col("rank") + 1).alias("rank"))
    return (
        held.select(
            "pair", col("doc_id").alias("source_id"), struct(*_HOLDER).alias("source")
        )
        .withColumn("rank", dense_rank().over(pair_window))
        .join(asked, "pair")
        .filter(
            _has_similar_span_length(identity) & (col("source_id") < col("last.doc_id"))
        )
        .withColumn(
            "rows", when(lead("pair").over(pair_window).isNull(), 2).otherwise(1)
        )
        .select(
            "pair",
            inline(F.slice(array(struct("source", "rank"), last_entry), 1, "rows")),
        )
        .select("pair", col("source.doc_id").alias("source_id"), "source", "rank")
    )


def _get_source_excerpts(
    sources: DataFrame, unresolved: DataFrame, words: DataFrame
) -> DataFrame:
    """Return the sources of unresolved pairs, with the ``words`` that each pair spans."""
    needed_sources = sources.join(
        unresolved.select("pair").distinct(), "pair", "left_semi"
    )
    excerpt = slice_words(col("source.start"), col("source.end") - col("source.start"))
    source_words = words.withColumnRenamed("doc_id", "source_id")
    return needed_sources.join(source_words, "source_id").withColumn("words", excerpt)


def _has_similar_span_length(identity: float) -> Column:
    """Check whether a pair can span a similar number of words in the document and its ``source``."""
    return (col("source.most") >= col("least") * identity - ROUNDING_TOLERANCE) & (
        col("source.least") <= col("most") * (2 - identity) + ROUNDING_TOLERANCE
    )


def _build_candidate_regions(
    matches: DataFrame, passages: DataFrame, identity: float
) -> DataFrame:
    """Build one region per document and source, bounding all pairs of similar length in both."""
    bounds = array(
        array(F.min("start"), F.min("source.start"), lit(0)),
        array(F.max("end"), F.max("source.end"), lit(0)),
    )
    is_earlier = col("source_id") < col("doc_id")
    by_source = matches.filter(is_earlier & _has_similar_span_length(identity)).groupBy(
        "doc_id", "source_id"
    )
    regions = by_source.agg(bounds.alias("runs")).join(
        _collect_spans(passages), "doc_id", "left"
    )
    overlapping_spans = expr(
        "filter(spans, span -> span[0] < runs[1][0] AND span[1] > runs[0][0])"
    )
    return regions.withColumn("spans", coalesce(overlapping_spans, array()))


def _collect_spans(passages: DataFrame) -> DataFrame:
    return passages.groupBy("doc_id").agg(
        collect_set(array("start", "end")).alias("spans")
    )


@dataclass(frozen=True)
class _PhrasePairer:
    """Generate the pairs of phrases in a document that could open and close a passage."""

    min_words: int
    identity: float
    seed_words: int

    @property
    def reach(self) -> float:
        """Return the maximum seed-to-seed distance that needs to be searched.

        Any longer passage contains a shorter one. Otherwise all its seeds would lie near its ends,
        with too many edits between them.
        """
        intact_fraction = max(
            1 - self.seed_words * (1 - self.identity), ROUNDING_TOLERANCE
        )
        return 2 * self.min_words / intact_fraction + ROUNDING_TOLERANCE

    def doubtful(self, phrases: DataFrame, passages: DataFrame) -> DataFrame:
        """Find unresolved pairs: those around uncovered words whose new seeds fit the edit budget."""
        max_edit_rate = 1 - self.identity

        def find_unresolved_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, own, doc_offsets in self._laid_out(
                batches, lambda own: own["earlier"]
            ):
                covered = np.zeros(doc_offsets[-1], bool)
                for doc_start, doc_end, spans in zip(
                    doc_offsets, doc_offsets[1:], rows["spans"].to_pylist()
                ):
                    for start, end in spans or []:
                        covered[doc_start:doc_end][start:end] = True
                starts, ends = own["start"], own["end"]
                new_seeds = starts[1:] - ends[:-1] + self.seed_words - 1
                cumulative_edits = offsets_of(-(-new_seeds // self.seed_words))
                min_ends = np.maximum(
                    starts + self.min_words, _next_marked_index(~covered, starts) + 1
                )
                max_gaps = np.clip(
                    _next_marked_index(covered, ends) - ends,
                    2 * self.min_words,
                    self.reach,
                )
                for first, last in _iter_phrase_pairs(own, min_ends, ends + max_gaps):
                    max_edits = (
                        ends[last] - starts[first]
                    ) * max_edit_rate + ROUNDING_TOLERANCE
                    within_budget = (
                        cumulative_edits[last] - cumulative_edits[first] <= max_edits
                    )
                    yield _merge_duplicate_pairs(
                        own, first[within_budget], last[within_budget], self.min_words
                    )

        covered_spans = _collect_spans(passages).hint("shuffle_hash")
        return phrases.join(covered_spans, "doc_id", "left").mapInArrow(
            find_unresolved_pairs, _DOUBTS
        )

    def held(self, phrases: DataFrame, asked: DataFrame) -> DataFrame:
        """Find the unresolved pairs in every potential source, allowing a few false positives.

        The last document in which a pair is unresolved is excluded: it cannot be a source, and
        most pairs occur in no other document.
        """
        endpoints = array_union(collect_set("opening"), collect_set("closing")).alias(
            "ends"
        )
        by_last_doc = asked.groupBy(col("last.doc_id").alias("doc_id"))
        last_docs = materialize(
            by_last_doc.agg(collect_list("pair").alias("pairs"), endpoints)
        )
        hash_filter = HashFilter.of(last_docs.select(explode(concat("pairs", "ends"))))
        min_length = int(self.min_words * self.identity)

        def find_source_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, own, _ in self._laid_out(
                batches, lambda own: hash_filter.may_hold(own["phrase"])
            ):
                counts = rows["pairs"].value_lengths().fill_null(0).to_numpy()
                excluded_keys = _doc_pair_keys(
                    rows["doc_id"].take(get_segment_ids(counts)),
                    rows["pairs"].flatten(),
                )
                max_starts = own["end"] + self.reach * (2 - self.identity)
                for first, last in _iter_outer_pairs(
                    own, own["start"] + min_length, max_starts
                ):
                    mask = hash_filter.may_hold(_pair_keys(own, first, last))
                    source_pairs = _merge_duplicate_pairs(
                        own, first[mask], last[mask], min_length
                    )
                    mask = ~np.isin(
                        _doc_pair_keys(source_pairs["doc_id"], source_pairs["pair"]),
                        excluded_keys,
                    )
                    yield source_pairs.drop_columns(
                        ["opening", "closing", "stretches"]
                    ).filter(mask)

        excluded_pairs = last_docs.select("doc_id", "pairs").hint("shuffle_hash")
        return phrases.join(excluded_pairs, "doc_id", "left").mapInArrow(
            find_source_pairs, _PAIRS
        )

    def _laid_out(
        self,
        batches: Iterator[pa.RecordBatch],
        predicate: Callable[[Phrases], np.ndarray],
    ) -> Iterator[tuple[pa.RecordBatch, Phrases, np.ndarray]]:
        """Yield chunks of concatenated documents as (rows, selected phrases, document offsets).

        Consecutive repeats of a phrase are merged into one entry, where ``further`` is the distance
        from the start of the first repeat to the start of the last.
        """
        for batch in batches:
            phrases, offsets = from_binary(batch["phrases"], PHRASE_DTYPE)
            for row_slice in bounded_slices(
                sizes := np.diff(offsets), _PHRASES_AT_ONCE
            ):
                records = phrases[offsets[row_slice.start] : offsets[row_slice.stop]]
                columns = {name: records[name].copy() for name in PHRASE_DTYPE.names}
                if not (mask := predicate(columns)).any():
                    continue
                seed_ends = columns["position"] + columns["seeds"]
                doc_offsets = offsets_of(
                    seed_ends[np.cumsum(sizes[row_slice]) - 1] + self.seed_words
                )
                doc_indices = get_segment_ids(sizes[row_slice])[mask]
                phrase_hashes = columns["phrase"][mask]
                seed_counts = columns["seeds"][mask]
                starts = columns["position"][mask] + doc_offsets[doc_indices]
                first_indices = run_starts(
                    phrase_hashes, starts - offsets_of(seed_counts)[:-1]
                )
                last_starts = np.maximum.reduceat(starts, first_indices)
                merged_phrases = {
                    "doc_id": batch["doc_id"][row_slice].to_numpy()[
                        doc_indices[first_indices]
                    ],
                    "origin": doc_offsets[doc_indices[first_indices]],
                    "limit": doc_offsets[doc_indices[first_indices] + 1],
                    "phrase": phrase_hashes[first_indices],
                    "start": starts[first_indices],
                    "end": last_starts
                    + seed_counts[first_indices]
                    + self.seed_words
                    - 1,
                    "further": last_starts - starts[first_indices],
                }
                yield batch[row_slice], merged_phrases, doc_offsets


def _next_marked_index(mask: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the first True index at or after each position, or ``len(mask)`` if there is none."""
    marked_indices = np.append(np.flatnonzero(mask), len(mask))
    return marked_indices[np.searchsorted(marked_indices, positions)]


def _iter_phrase_pairs(
    own: Phrases, min_ends: np.ndarray, max_starts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of opening and closing phrases from the same document, in chunks.

    A closing phrase must end at or after ``min_ends`` and start at or before ``max_starts``.
    """
    lows, highs = _find_pairing_bounds(own, min_ends, max_starts)
    for chunk in bounded_slices(counts := highs - lows, _PAIRS_AT_ONCE):
        yield chunk.start + get_segment_ids(counts[chunk]), concat_ranges(
            lows[chunk], counts[chunk]
        )


def _iter_outer_pairs(
    own: Phrases, min_ends: np.ndarray, max_starts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Like ``_iter_phrase_pairs``, but close only on a phrase's first or last occurrence in range.

    Occurrences in between affect neither a pair's bounds nor its minimum and maximum length.
    """
    lows, highs = _find_pairing_bounds(own, min_ends, max_starts)
    order = np.argsort(own["phrase"], kind="stable")
    repeats = np.flatnonzero(np.diff(own["phrase"][order]) == 0)
    prev_indices = np.full(len(order), -1)
    next_indices = np.full(len(order), len(order))
    prev_indices[order[repeats + 1]], next_indices[order[repeats]] = (
        order[repeats],
        order[repeats + 1],
    )
    for chunk in bounded_slices(highs - lows, _PAIRS_AT_ONCE):
        last = np.arange(lows[chunk.start], highs[chunk.stop - 1])
        # Skip the middle opening phrases, whose range includes both the previous and next occurrence.
        start, skip_start = np.searchsorted(
            highs[chunk], [last, next_indices[last]], "right"
        )
        skip_end, end = np.searchsorted(
            lows[chunk], [prev_indices[last], last], "right"
        )
        skip_end = np.maximum(skip_end, skip_start := np.minimum(skip_start, end))
        counts = np.append(skip_start - start, end - skip_end)
        yield chunk.start + concat_ranges(np.append(start, skip_end), counts), np.tile(
            last, 2
        ).repeat(counts)


def _find_pairing_bounds(
    own: Phrases, min_ends: np.ndarray, max_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    lows = np.searchsorted(own["end"], min_ends)
    highs = np.searchsorted(
        own["start"], np.minimum(max_starts, own["limit"] - 1), "right"
    )
    return lows, np.maximum(highs, lows)


def _pair_keys(own: Phrases, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return (
        mix64(own["phrase"].view(np.uint64)).view(np.int64)[first] + own["phrase"][last]
    )


def _doc_pair_keys(doc_ids: pa.Array, pairs: pa.Array) -> np.ndarray:
    return mix64(doc_ids.to_numpy().view(np.uint64)).view(np.int64) ^ pairs.to_numpy()


def _merge_duplicate_pairs(
    own: Phrases, first: np.ndarray, last: np.ndarray, min_length: int
) -> pa.RecordBatch:
    """Aggregate pair occurrences into one row per document and pair key."""
    keys = _pair_keys(own, first, last)
    order = np.lexsort((keys, own["origin"][first]))
    keys = keys[order]
    first = first[order]
    last = last[order]
    group_starts = run_starts(doc_offsets := own["origin"][first], keys)
    starts = own["start"][first] - doc_offsets
    ends = own["end"][last] - doc_offsets
    spans = np.empty(len(keys), SPAN_DTYPE)
    spans["start"], spans["most"] = starts + own["further"][first], ends - starts
    spans["size"] = np.maximum(ends - own["further"][last] - spans["start"], 1)
    min_span_lengths = np.maximum(spans["size"], min_length)
    return pa.record_batch(
        {
            "doc_id": own["doc_id"][first[group_starts]],
            "pair": keys[group_starts],
            "start": np.minimum.reduceat(starts, group_starts).astype(np.int32),
            "end": np.maximum.reduceat(ends, group_starts).astype(np.int32),
            "least": np.minimum.reduceat(min_span_lengths, group_starts).astype(
                np.int32
            ),
            "most": np.maximum.reduceat(ends - starts, group_starts).astype(np.int32),
            "opening": own["phrase"][first[group_starts]],
            "closing": own["phrase"][last[group_starts]],
            "stretches": merge_similar_spans(spans, np.append(group_starts, len(keys))),
        }
    )

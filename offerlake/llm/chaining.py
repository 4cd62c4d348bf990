"""Align passages of a query text and a source text by collinear chaining of their shared seeds."""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from offerlake.llm.arrays import (
    GOLDEN_GAMMA,
    get_segment_ids,
    concat_ranges,
    run_starts,
)

# Gap penalty for each word a chain skips in either text; a matched word scores 1.
_GAP_COST = 0.1
# Stop extending an alignment after this many edits without a score improvement.
_MAX_STALLED_EDITS = 4
# Number of diagonals searched on either side of the furthest-reaching one during extension.
_BAND_WIDTH = 32
# Prevents floating-point error from rejecting an alignment exactly at the identity threshold.
ROUNDING_TOLERANCE = 1e-6

Words = Sequence[int]
# Whether the query and source excerpts, respectively, are truncated at a given end.
TruncationFlags = tuple[bool, bool]


class ExcerptTooShortError(Exception):
    """Raised when an alignment extension reaches a truncated end of an excerpt."""


class Run(NamedTuple):
    """An ungapped seed match beginning at ``start`` in the query and ``source_start`` in the source."""

    start: int
    source_start: int
    length: int


class Alignment(NamedTuple):
    """Two aligned word spans and their edit count (insertions, deletions and substitutions)."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class _MaxFenwickTree:
    """Fenwick tree for prefix-maximum queries, returning the best score and its run index."""

    _NOTHING = (float("-inf"), -1)

    def __init__(self, size: int) -> None:
        self._nodes = [self._NOTHING] * (size + 1)

    def offer(self, position: int, score: float, run_index: int) -> None:
        position += 1
        while position < len(self._nodes):
            self._nodes[position] = max(self._nodes[position], (score, run_index))
            position += position & -position

    def best_before(self, position: int) -> tuple[float, int]:
        best = self._NOTHING
        while position:
            best = max(best, self._nodes[position])
            position -= position & -position
        return best


def build_collinear_chains(
    runs: Sequence[Run], gap_cost: float = _GAP_COST
) -> list[list[Run]]:
    """Partition runs into chains that advance in both texts, highest-scoring chain first.

    The gap cost separates into one term for the preceding run and one for the following run. A
    run's best predecessor is therefore a prefix maximum over the runs that end before it, giving
    ``O(n log n)`` time for ``n`` runs.
    """
    if len(runs) == 1:
        return [list(runs)]
    runs = sorted(runs)
    source_ends = sorted(run.source_start + run.length for run in runs)
    pending_ends = sorted(
        (run.start + run.length, index) for index, run in enumerate(runs)
    )[::-1]
    score_tree = _MaxFenwickTree(len(runs))
    scores, predecessors = [], []
    for run in runs:
        while pending_ends[-1][0] <= run.start:
            end, index = pending_ends.pop()
            source_end = runs[index].source_start + runs[index].length
            adjusted_score = scores[index] + gap_cost * (end + source_end)
            score_tree.offer(
                bisect_left(source_ends, source_end), adjusted_score, index
            )
        adjusted_score, index = score_tree.best_before(
            bisect_right(source_ends, run.source_start)
        )
        prefix_score = adjusted_score - gap_cost * (run.start + run.source_start)
        scores.append(run.length + max(prefix_score, 0))
        predecessors.append(index if prefix_score > 0 else None)

    chains, unused = [], set(range(len(runs)))
    for index in sorted(unused, key=scores.__getitem__, reverse=True):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(runs[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    chain: Sequence[Run],
    query: Words,
    source: Words,
    min_identity: float,
    truncated_left: TruncationFlags = (False, False),
    truncated_right: TruncationFlags = (False, False),
) -> list[Alignment]:
    """Return a chain's alignments that meet ``min_identity``, each extended in both directions.

    Alignments are maximal, so a gap may contain as many edits as the matches on both sides can
    offset. A span already covered by the previous alignment's extension is skipped.
    Raises ``ExcerptTooShortError`` if the result depends on words beyond a truncated end.
    """

    def extend_left(span: Alignment) -> Alignment:
        flanks = query[: span.start][::-1], source[: span.source_start][::-1]
        query_len, source_len, edits = _extend_alignment(
            *flanks, min_identity, truncated_left
        )
        return span._replace(
            start=span.start - query_len,
            source_start=span.source_start - source_len,
            edits=span.edits + edits,
        )

    def extend_right(span: Alignment) -> Alignment:
        flanks = query[span.end :], source[span.source_end :]
        query_len, source_len, edits = _extend_alignment(
            *flanks, min_identity, truncated_right
        )
        return span._replace(
            end=span.end + query_len,
            source_end=span.source_end + source_len,
            edits=span.edits + edits,
        )

    anchors = []
    for start, source_start, length in chain:
        end = start + length
        source_end = source_start + length
        edits = sum(map(int.__ne__, query[start:end], source[source_start:source_end]))
        anchors.append(Alignment(start, end, source_start, source_end, edits))
    anchors[0] = extend_left(anchors[0])
    anchors[-1] = extend_right(anchors[-1])
    alignments: list[Alignment] = []
    for candidate in _find_longest_alignments(anchors, query, source, min_identity):
        if not alignments or alignments[-1].end < candidate.end:
            candidate = (
                candidate
                if candidate.start == anchors[0].start
                else extend_left(candidate)
            )
            alignments.append(
                candidate
                if candidate.end == anchors[-1].end
                else extend_right(candidate)
            )
    return alignments


def align_region(
    bounds: Sequence[Run],
    query: Words,
    source: Words,
    align: Callable[[Sequence[Run]], list[Alignment]],
    seed_words: int,
) -> Iterator[Alignment]:
    """Chain all shared seeds within ``bounds`` and yield the alignments produced by ``align``.

    Repetitive text produces many matches, so spans that are already covered are skipped.
    """
    (start, source_start, _), (end, source_end, _) = bounds
    matches = _find_maximal_matches(
        query[start:end], source[source_start:source_end], seed_words
    )
    runs = [
        Run(start + query_pos, source_start + source_pos, size)
        for query_pos, source_pos, size in matches
    ]
    covered = bytearray(len(query))
    for chain in build_collinear_chains(runs):
        if any(0 in covered[run.start : run.start + run.length] for run in chain):
            for alignment in align(chain):
                if 0 in covered[alignment.start : alignment.end]:
                    covered[alignment.start : alignment.end] = b"\1" * (
                        alignment.end - alignment.start
                    )
                    yield alignment


def _find_maximal_matches(query: Words, source: Words, seed_words: int) -> list[Run]:
    """Find maximal exact matches of at least ``seed_words`` words.

    Tandem repeats in both texts match at every shift. Only enough of those matches are kept to
    preserve coverage of both texts.
    """
    if min(len(query), len(source)) < seed_words:
        return []
    seeds = _assign_seed_ids(np.append(query, source).astype(np.uint64), seed_words)
    query_seeds = seeds[: len(query) - seed_words + 1]
    source_seeds = seeds[len(query) :]
    query_pos, source_pos = _find_match_starts(query_seeds, source_seeds)
    starts = np.sort(source_pos - query_pos << 32 | query_pos)
    query_pos, source_pos = _find_match_starts(query_seeds[::-1], source_seeds[::-1])
    ends = np.sort(
        len(source) - source_pos - len(query) + query_pos << 32 | len(query) - query_pos
    )
    sizes, query_pos = ends - starts, starts & 0xFFFFFFFF
    source_pos = query_pos + (starts >> 32)
    # Each pass swaps query and source. Among runs with the same end in one text and the same start
    # in the other, the longest contains the rest.
    for _ in range(2):
        order = np.lexsort(
            (query_pos, endpoint_keys := query_pos + sizes << 32 | source_pos)
        )
        longest = order[run_starts(endpoint_keys[order])]
        sizes, query_pos, source_pos = (
            sizes[longest],
            source_pos[longest],
            query_pos[longest],
        )
    runs = sorted(zip(sizes.tolist(), query_pos.tolist(), source_pos.tolist()))
    for _ in range(2):
        runs = sorted(
            (size, source_pos, query_pos)
            for (size, query_pos), group in groupby(runs, itemgetter(0, 1))
            for source_pos in _select_covering_starts([run[2] for run in group], size)
        )
    return [Run(query_pos, source_pos, size) for size, query_pos, source_pos in runs]


def _assign_seed_ids(words: np.ndarray, seed_words: int) -> np.ndarray:
    """Assign a non-negative ID to each n-gram of ``seed_words`` words. Equal n-grams share an ID."""
    hashes = np.zeros(len(words) - seed_words + 1, np.uint64)
    for shift in range(seed_words):
        hashes = hashes * GOLDEN_GAMMA + words[shift : shift + len(hashes)]
    return np.sort(hashes).searchsorted(hashes)


def _find_match_starts(
    query_seeds: np.ndarray, source_seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and source positions of seed matches that cannot be extended to the left."""

    def pack_with_previous(seed_ids: np.ndarray, sentinel: int) -> np.ndarray:
        return seed_ids << 32 | np.concatenate(([sentinel], seed_ids[:-1] + 2))

    query_keys = pack_with_previous(query_seeds, 0)
    source_keys = pack_with_previous(source_seeds, 1)
    order = source_keys.argsort()
    # From each seed's range of sorted source keys, exclude the subrange with the same previous seed.
    bounds = np.array(
        [query_seeds << 32, query_keys + 1, query_keys, query_seeds + 1 << 32]
    ).reshape(2, -1)
    lows, highs = source_keys[order].searchsorted(bounds)
    return (
        get_segment_ids(highs - lows) % len(query_seeds),
        order[concat_ranges(lows, highs - lows)],
    )


def _select_covering_starts(starts: list[int], length: int) -> Iterator[int]:
    """Yield a minimal subset of the sorted ``starts`` whose runs still cover the same words."""
    covered_end = -1
    for start, next_start in pairwise([*starts, float("inf")]):
        if next_start > covered_end:
            covered_end = start + length
            yield start


def _find_longest_alignments(
    anchors: list[Alignment], query: Words, source: Words, min_identity: float
) -> Iterator[Alignment]:
    """From each anchor, yield the longest span of anchors and gaps that meets ``min_identity``."""
    edits_before = [0]
    for left, right in pairwise(anchors):
        gaps = (
            query[left.end : right.start],
            source[left.source_end : right.source_start],
        )
        edits_before.append(edits_before[-1] + left.edits + _edit_distance(*gaps))
    max_error_rate = 1 - min_identity
    excess_edits = [
        edits + anchor.edits - anchor.end * max_error_rate
        for anchor, edits in zip(anchors, edits_before)
    ]
    suffix_minima = list(accumulate(excess_edits[::-1], min))[::-1]
    for index, (anchor, edits) in enumerate(zip(anchors, edits_before)):
        last = (
            bisect_right(
                suffix_minima,
                edits - anchor.start * max_error_rate + ROUNDING_TOLERANCE,
            )
            - 1
        )
        if last >= index:
            edits = edits_before[last] + anchors[last].edits - edits
            yield anchors[last]._replace(
                start=anchor.start, source_start=anchor.source_start, edits=edits
            )


def _edit_distance(query: Words, source: Words) -> int:
    """Compute the exact edit distance, storing each DP column in two bit vectors (Myers, 1999)."""
    match_masks: dict[int, int] = {}
    for position, word in enumerate(source):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    column_mask = (1 << len(source)) - 1
    vert_pos, vert_neg = column_mask, 0
    for word in query:
        match_or_neg = match_masks.get(word, 0) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos ^ vert_pos) | match_or_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & column_mask
        vert_neg = horiz_pos & diag_zero & column_mask
    return len(query) + vert_pos.bit_count() - vert_neg.bit_count()


def _extend_alignment(
    query: Words, source: Words, min_identity: float, truncated: TruncationFlags
) -> tuple[int, int, int]:
    """Return the query length, source length and edit count of the best prefix alignment."""
    best, best_score = (0, 0, 0), 0.0
    for edits, wavefront in enumerate(_iter_wavefronts(query, source)):
        diagonal = max(wavefront, key=wavefront.__getitem__)
        if truncated[0] and wavefront[diagonal] == len(query):
            raise ExcerptTooShortError
        if truncated[1] and max(map(sum, wavefront.items())) == len(source):
            raise ExcerptTooShortError
        score = wavefront[diagonal] * (1 - min_identity) - edits
        if score >= best_score - ROUNDING_TOLERANCE:
            best = (wavefront[diagonal], wavefront[diagonal] + diagonal, edits)
            best_score = score
        elif edits >= best[2] + _MAX_STALLED_EDITS:
            break
    return best


def _iter_wavefronts(query: Words, source: Words) -> Iterator[dict[int, int]]:
    """Yield the furthest query offset on each diagonal in the band, for 0, 1, 2, ... edits."""
    starts = {0: 0}
    while True:
        wavefront = {}
        for diagonal, offset in starts.items():
            limit = min(len(query), len(source) - diagonal)
            while offset < limit and query[offset] == source[offset + diagonal]:
                offset += 1
            if -len(query) <= diagonal <= len(source):
                wavefront[diagonal] = min(offset, limit)
        yield wavefront
        best_diag = max(wavefront, key=wavefront.__getitem__)
        min_diag, max_diag = max(min(wavefront) - 1, best_diag - _BAND_WIDTH), min(
            max(wavefront) + 1, best_diag + _BAND_WIDTH
        )
        starts = {
            diagonal: max(
                wavefront.get(diagonal - 1, -1),
                wavefront.get(diagonal, -2) + 1,
                wavefront.get(diagonal + 1, -2) + 1,
            )
            for diagonal in range(min_diag, max_diag + 1)
        }

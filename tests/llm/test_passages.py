import os
import random
from itertools import pairwise
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlake.llm import other_sources
from offerlake.llm.chaining import Run, align_chain, build_collinear_chains
from offerlake.llm.key_filter import HashFilter
from offerlake.llm.passages import (
    _aligned,
    find_repeated_passages,
    remove_repeated_passages,
)
from offerlake.workspace import materialize_as_table
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    get_shingles,
)
from tests.support import to_sorted_tuples

RUNS = st.builds(Run, st.integers(0, 80), st.integers(0, 80), st.integers(1, 12))
WORDS = st.lists(st.integers(0, 2), max_size=10)
COUNT_COLUMNS = ("doc_id", "n_removed")


def gaps(first, second):
    return [second[side] - first[side] - first.length for side in (0, 1)]


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for word in left:
        prev_row, row = row, [row[0] + 1]
        for i, other in enumerate(right):
            row.append(
                min(row[-1] + 1, prev_row[i + 1] + 1, prev_row[i] + (word != other))
            )
    return row[-1]


def corrupt_interior_words(words, edits, rng):
    """Return a same-length copy with random edits outside the first and last five words."""
    copy = list(words)
    while edits:
        pos, other_pos = rng.sample(range(5, len(words) - 5), 2)
        moved = edits > 1 and rng.random() < 0.3
        del copy[pos]
        copy.insert(other_pos if moved else pos, f"x{rng.random()}")
        edits -= 1 + moved
    return copy


def corrupt_every_nth_word(step, words):
    """Return a copy with the last of every ``step`` words replaced."""
    return [
        f"x{word}" if pos % step == step - 1 else word for pos, word in enumerate(words)
    ]


def count_removed_words(spark, texts):
    docs = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    return [
        count
        for _, count in sorted(
            to_sorted_tuples(remove_repeated_passages(docs), *COUNT_COLUMNS)
        )
    ]


@given(st.lists(RUNS, min_size=1, max_size=14, unique=True))
@settings(deadline=None)
def test_best_chain_score_matches_brute_force(runs):
    best = {}
    for run in sorted(runs):
        prev_scores = [
            best[prev] - sum(gaps(prev, run)) / 4
            for prev in best
            if min(gaps(prev, run)) >= 0
        ]
        best[run] = run.length + max([0, *prev_scores])
    chains = build_collinear_chains(runs, gap_cost=0.25)
    total_gap = sum(sum(gaps(*pair)) for pair in pairwise(chains[0]))
    assert sum(run.length for run in chains[0]) - total_gap / 4 == max(best.values())
    assert sorted(run for chain in chains for run in chain) == sorted(runs)
    assert all(min(gaps(*pair)) >= 0 for chain in chains for pair in pairwise(chain))


@given(WORDS, WORDS, WORDS, WORDS)
@settings(deadline=None)
def test_alignment_edit_count_equals_edit_distance(gap, source_gap, tail, source_tail):
    head = list(range(10, 40))
    middle = list(range(40, 70))
    words = head + gap + middle + tail
    source = head + source_gap + middle + source_tail
    chain = [Run(0, 0, 30), Run(30 + len(gap), 30 + len(source_gap), 30)]
    (alignment,) = align_chain(chain, words, source, 0.8)
    assert alignment.edits == edit_distance(
        words[: alignment.end], source[: alignment.source_end]
    )


def test_long_copy_with_scattered_edits_yields_one_alignment():
    source = list(range(40_000))
    words = [-word if word % 200 >= 50 and word % 7 == 0 else word for word in source]
    (chain,) = build_collinear_chains(
        [Run(start, start, 50) for start in source[::200]]
    )
    end = chain[-1].start + 50
    edits = sum(word < 0 for word in words[:end])
    assert align_chain(chain, words[:end], source[:end], 0.8) == [
        (0, end, 0, end, edits)
    ]


def test_alignment_handles_large_offset_drift():
    source = list(range(5005))
    words = [word for word in source if word % 10 != 9]
    assert align_chain([Run(0, 0, 8)], words, source, 0.75) == [(0, 4505, 0, 5005, 500)]


@pytest.mark.parametrize(("length", "added"), [(73, 17), (400, 90)])
def test_single_gap_can_use_edit_budget_of_whole_chain(length, added):
    source = list(range(length))
    words = [*source[:20], *[-1] * added, *source[20:30], -2, *source[31:]]
    chain = [Run(0, 0, 20), Run(20 + added, 20, 10), Run(31 + added, 31, length - 31)]
    assert align_chain(chain, words, source, 0.8) == [
        (0, length + added, 0, length, added + 1)
    ]


def test_alignment_extends_beyond_initially_fetched_words(spark):
    source = prose(1007, 0).split()
    # Synthetic copy with every eighth word replaced, except in the middle.
    copy = [
        f"x{n}" if n % 8 == 7 and not 490 < n < 520 else word
        for n, word in enumerate(source)
    ]
    docs = documents(spark, {1: " ".join(source), 2: " ".join(copy)}).select(
        "doc_id", "text"
    )
    schema = "doc_id bigint, source_id bigint, runs array<array<int>>, spans array<array<bigint>>"
    chains_df = spark.createDataFrame([(2, 1, [[495, 495, 20]], None)], schema)
    assert to_sorted_tuples(_aligned(chains_df, docs, 50, 0.8)) == [
        (2, 0, 1007, 1, 0, 1007, 121)
    ]


def test_finds_exact_word_offsets_of_injected_passages(spark, large_scale):
    passage = prose(120, 0).split()
    fuzzy = [
        *passage[:30],
        "new",
        *passage[31:60],
        "one",
        "more",
        *passage[60:90],
        *passage[91:],
    ]
    copies = {
        2: passage,
        3: fuzzy,
        4: passage[20:70],
        5: passage[20:69],
        6: passage[::-1],
    }
    texts = {
        1: f"{prose(7, 1)} {' '.join(passage)} {prose(40, 11)}",
        7: f"{prose(70, 7)} " * 2,
    }
    for doc_id, words in copies.items():
        texts[doc_id] = (
            f"{prose(100, doc_id)} {' '.join(words).upper()}\n{prose(9, 20 + doc_id)}"
        )
    assert to_sorted_tuples(find_repeated_passages(documents(spark, texts))) == [
        (2, 100, 220, 1, 7, 127, 0),
        (3, 100, 221, 1, 7, 127, 4),
        (4, 100, 150, 1, 27, 77, 0),
    ]


def test_near_duplicate_detection_matches_full_text_alignment(spark):
    rng = random.Random(0)
    sources = [prose(rng.randint(50, 100), seed).split() for seed in range(400)]
    copies = [
        corrupt_interior_words(source, len(source) * (n % 4 + 1) // 20, rng)
        for n, source in enumerate(sources)
    ]
    for step in (5, 8, 10):
        sources.append(prose(79, -step).split())
        copies.append(corrupt_every_nth_word(step, sources[-1]))
    assert all(
        5 * edit_distance(copy, source) <= len(copy)
        for copy, source in zip(copies, sources)
    )
    assert count_removed_words(spark, sources + copies) == [0] * len(sources) + list(
        map(len, copies)
    )


@pytest.mark.parametrize("copies", [0, 300])
def test_common_passage_matches_only_first_occurrence(spark, copies):
    texts = {n: f"{prose(n % 40, n)} own{n} {prose(50, -5)}" for n in range(copies)}
    matches_df = find_repeated_passages(documents(spark, texts))
    assert to_sorted_tuples(matches_df, "doc_id", "source_id") == [
        (doc_id, 0) for doc_id in range(1, copies)
    ]


def test_covers_all_exact_repeats_despite_earlier_partial_matches(spark):
    rng = random.Random(0)
    passage = prose(130, 0).split()
    texts = [" ".join(passage[start : start + 30]) for start in range(0, 110, 5)]
    texts += [f"{prose(30, seed)} {' '.join(passage)}" for seed in (1, 2)]
    fragments = [
        *(prose(rng.randrange(5, 45), seed) for seed in (3, 4, 5)),
        "la " * 30,
        "to be " * 9,
    ]
    texts += [" ".join(rng.choices(fragments, k=1 + i // 6)) for i in range(60)]
    seen, repeated = set(), set()
    for doc_id, text in enumerate(texts):
        windows = [window for window in get_shingles(text, 50) if len(window) == 50]
        starts = [start for start, window in enumerate(windows) if window in seen]
        repeated |= {
            (doc_id, start + offset) for start in starts for offset in range(50)
        }
        seen.update(windows)

    matches = to_sorted_tuples(
        find_repeated_passages(documents(spark, list(enumerate(texts))), identity=1)
    )
    assert {
        (row[0], pos) for row in matches for pos in range(row[1], row[2])
    } == repeated
    for doc_id, start, end, source_id, source_start, source_end, _ in matches:
        assert (
            texts[doc_id].split()[start:end]
            == texts[source_id].split()[source_start:source_end]
        )


def test_removes_near_duplicate_despite_earlier_partial_matches(spark):
    texts, expected = [], []
    for step in (40, 7):
        passage = prose(130, step).split()
        texts += [passage[start : start + 30] for start in range(0, 110, 5)]
        texts += [passage, corrupt_every_nth_word(step, passage)]
        expected += [0] * 23 + [130]
    assert count_removed_words(spark, texts) == expected


def test_finds_source_when_many_earlier_texts_share_its_seeds(spark):
    passage = prose(60, 0).split()
    distractors = [
        [*passage[:14], *prose(32, seed).split(), *passage[46:]]
        for seed in range(1, 140)
    ]
    copy = [*passage[:11], *corrupt_every_nth_word(4, passage[11:47]), *passage[47:]]
    assert count_removed_words(spark, [*distractors, passage, copy]) == [0] * 140 + [60]


def test_shared_header_and_footer_do_not_cause_all_pairs_comparison(spark, monkeypatch):
    chain_counts = []

    def spy_aligned(chains_df, *args):
        chain_counts.append(chains_df.count())
        return _aligned(chains_df, *args)

    monkeypatch.setattr("offerlake.llm.passages._aligned", spy_aligned)
    header = prose(13, -1).split()
    footer = prose(13, -2).split()
    texts = [
        [*header, *(f"w{n}.{pos}" for pos in range(40)), *footer] for n in range(100)
    ]
    assert count_removed_words(spark, texts) == [0] * 100
    assert sum(chain_counts) <= 5 * len(texts)


def test_finds_sources_in_every_block_of_a_common_pair(spark, monkeypatch):
    monkeypatch.setattr("offerlake.llm.common_pairs._HOLDERS_PER_BLOCK", 7)
    header = prose(13, -1).split()
    footer = prose(13, -2).split()
    bodies = [[f"w{n}.{pos}" for pos in range(33)] for n in range(30)]
    bodies += [corrupt_every_nth_word(4, body) for body in bodies]
    texts = [[*header, *body, *footer] for body in bodies]
    for doc_id, words in enumerate(texts):
        words[13] = words[-14] = f"own{doc_id}"
    assert count_removed_words(spark, texts) == [0] * 30 + [59] * 30


def test_matching_duplicates_materializes_under_three_bytes_per_word(
    spark, monkeypatch
):
    file_sizes = []

    def spy_materialize(df):
        table = materialize_as_table(df)
        file_sizes.extend(
            os.path.getsize(urlparse(file).path) for file in table.inputFiles()
        )
        return table

    monkeypatch.setattr("offerlake.llm.corpus.materialize_as_table", spy_materialize)
    texts = [[f"w{n % 20}.{pos}" for pos in range(2000)] for n in range(100)]
    assert count_removed_words(spark, texts) == [0] * 20 + [2000] * 80
    assert sum(file_sizes) < 3 * sum(map(len, texts))


def test_copies_of_periodic_text_are_compared_with_one_source(spark, monkeypatch):
    chain_counts = []

    def spy_aligned(chains_df, *args):
        chain_counts.append(chains_df.count())
        return _aligned(chains_df, *args)

    monkeypatch.setattr("offerlake.llm.passages._aligned", spy_aligned)
    source = prose(30, 0).split() * 10
    # Synthetic copies, each with a different word replaced.
    copies = [[*source[: 100 + n], f"x{n}", *source[101 + n :]] for n in range(20)]
    assert count_removed_words(spark, [source, *copies]) == [0] + [300] * 20
    assert chain_counts == [20]


def test_unresolved_spans_of_periodic_text_use_bounded_storage(spark, monkeypatch):
    sizes = []

    def spy_materialize(df):
        table = materialize_as_table(df)
        if "stretches" in table.columns:
            sizes.extend(len(row.stretches) for row in table.collect())
        return table

    monkeypatch.setattr("offerlake.llm.corpus.materialize_as_table", spy_materialize)
    pattern = ["tick", "tock"]
    fragments = [
        [*pattern * 3, *prose(44, seed).split(), *pattern * 3] for seed in range(5)
    ]
    texts = [pattern * 2, *fragments, pattern * 700, pattern * 700]
    assert count_removed_words(spark, texts) == [0] * 7 + [1400]
    assert 0 < sum(sizes) < 100 * sum(map(len, texts))


def test_phrase_pair_unique_to_query_document_has_no_candidate_sources(
    spark, monkeypatch
):
    counts = []
    original_holders = other_sources._holders

    def spy_holders(pairs_df, *args):
        counts.append(pairs_df.count())
        return original_holders(pairs_df, *args)

    monkeypatch.setattr(other_sources, "_holders", spy_holders)
    passage = prose(200, 0).split()
    texts = [*(passage[start : start + 10] for start in range(0, 200, 10)), passage]
    assert count_removed_words(spark, texts) == [0] * 21
    assert counts == [0]


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=40),
    st.integers(0, 12),
    st.integers(0, 20),
)
@settings(deadline=None)
def test_outer_pairs_use_nearest_and_farthest_occurrence_of_each_phrase(
    phrases, min_offset, max_offset
):
    starts = np.arange(len(phrases))
    occurrences = {
        "phrase": np.array(phrases),
        "start": starts,
        "end": starts + 4,
        "limit": len(phrases),
    }
    limits = (starts + min_offset, starts + max_offset)
    pair_ends = {}
    for first, last in zip(
        *next(other_sources._iter_phrase_pairs(occurrences, *limits))
    ):
        pair_ends.setdefault((first, phrases[last]), []).append(last)
    expected = {
        (first, agg(ends))
        for (first, _), ends in pair_ends.items()
        for agg in (min, max)
    }
    assert sorted(
        zip(*next(other_sources._iter_outer_pairs(occurrences, *limits)))
    ) == sorted(expected)


def test_hash_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(20_000).selectExpr("xxhash64(id)")
    hash_filter = HashFilter.of(hashes_df)
    assert hash_filter.may_hold(hashes_df.toArrow()[0].to_numpy()).all()
    random_hashes = np.random.default_rng(0).integers(-(1 << 63), 1 << 63, 100_000)
    assert hash_filter.may_hold(random_hashes).mean() < 0.002


def test_removes_repeated_passages_from_edge_case_documents(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, (8, f"Größe\n{LONG_TEXT}\nthe end")])
    expected = {doc_id: (text, 0) for doc_id, text in EDGE_CASE_TEXTS.items()}
    expected |= {6: ("", 60), 8: ("Größe\nthe end", 200_000)}
    result = to_sorted_tuples(
        remove_repeated_passages(docs), "doc_id", "text", "n_removed"
    )
    assert result == [(doc_id, *rest) for doc_id, rest in sorted(expected.items())]

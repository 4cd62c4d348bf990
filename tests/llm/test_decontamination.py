from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlake.llm.decontamination import (
    BenchmarkMatcher,
    drop_contaminated,
    find_contamination,
)
from offerlake.llm.queries import benchmark_contamination
from offerlake.llm.queries_sql import BENCHMARK_HITS_SQL
from offerlake.workspace import get_shared_folder
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    REPEATED_TEXT,
    run_corpus_sql,
    documents,
    prose,
)
from tests.support import create_df, get_physical_plan, records, to_sorted_tuples

WORDS = st.lists(st.sampled_from([b"a", b"b", b"ab"]), max_size=14)


def benchmark(spark, rows):
    return create_df(spark, rows, "item_id bigint, text string")


@given(st.lists(WORDS, max_size=4), WORDS, st.integers(1, 6))
@settings(deadline=None, max_examples=400)
def test_matcher_agrees_with_brute_force_ngram_search(items, words, window):
    matcher = BenchmarkMatcher(
        [(str(n), b" ".join(item)) for n, item in enumerate(items)], window
    )
    matches = {
        (*span, item)
        for spans, ids in matcher.occurrences(words)
        for span in spans
        for item in ids
    }
    assert matches == {
        (start, start + width, str(item_id))
        for item_id, item in enumerate(items)
        if (width := min(window, len(item)))
        for item_start in range(len(item) - width + 1)
        for start in range(len(words))
        if words[start : start + width] == item[item_start : item_start + width]
    }


def test_matcher_distinguishes_words_in_large_vocabulary():
    matcher = BenchmarkMatcher([(str(n), b"answer%d" % n) for n in range(5000)], 13)
    words = [*prose(2000, 1).encode().split(), b"answer77"]
    assert list(matcher.occurrences(words)) == [([(2000, 2001)], {"77"})]


def test_matcher_looks_up_items_once_per_distinct_ngram():
    matcher = BenchmarkMatcher(
        [(str(item_id), b"0 " * 30) for item_id in range(300)], 13
    )
    ((spans, items),) = matcher.occurrences([b"0"] * 5000)
    assert (
        sorted(spans) == [(start, start + 13) for start in range(4988)]
        and len(items) == 300
    )


def test_multi_megabyte_benchmark_uses_single_scan_without_shuffle(spark):
    items_df = benchmark(
        spark, [(item_id, f"{item_id} {LONG_TEXT}") for item_id in range(3)]
    )
    result_df = find_contamination(
        documents(spark, [(1, f"2 {LONG_TEXT[:200]}")]), items_df
    )
    plan = get_physical_plan(result_df)
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "parquet" not in plan
    )
    assert result_df.first().item_ids == ["0", "1", "2"]


def test_sharded_benchmark_matches_unsharded_without_persisting_text(
    spark, large_scale
):
    def get_stored_bytes():
        return sum(
            file.stat().st_size
            for file in Path(get_shared_folder(spark)).glob("*/*.parquet")
        )

    words = REPEATED_TEXT.split()
    items_df = benchmark(
        spark, [(i, " ".join(words[i : i + 14])) for i in range(0, 30, 3)]
    )
    docs_df = documents(spark, EDGE_CASE_ROWS)
    bytes_before = get_stored_bytes()
    sharded = records(find_contamination(docs_df, items_df, automaton_bytes=500))
    assert 0 < get_stored_bytes() - bytes_before < len(LONG_TEXT) / 20
    assert sorted(sharded, key=str) == sorted(
        records(find_contamination(docs_df, items_df)), key=str
    )


@pytest.mark.parametrize("automaton_bytes", [10**6, 12])
def test_hits_are_merged_and_mapped_to_original_text(spark, automaton_bytes):
    items_df = benchmark(
        spark, [(10, "What is Ünï?"), (9, "Ünï: forty-two"), (8, "forty tw")]
    )
    text = "🙂 so... WHAT  is\nÜnï -- Forty two! ünï"
    docs_df = documents(spark, [(1, text)])
    (row,) = records(
        find_contamination(docs_df, items_df, automaton_bytes=automaton_bytes)
    )
    assert (row["n_words"], row["n_hit"], row["item_ids"]) == (8, 5, ["10", "9"])
    (span,) = row["spans"]
    assert text[span["start"] : span["end"]] == "WHAT  is\nÜnï -- Forty two"


def test_drops_documents_at_five_percent_word_overlap(spark):
    docs_df = documents(
        spark, [(1, f"{prose(38, 1)} the answer"), (2, f"{prose(39, 2)} the answer")]
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, "The answer.")]))
    assert clean_df.columns == docs_df.columns and to_sorted_tuples(
        clean_df, "doc_id"
    ) == [(2,)]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    suffix = " ".join(LONG_TEXT.split()[-20:])
    items = [(1, suffix), (1, suffix), (None, REPEATED_TEXT), (2, None), (3, "?!")]
    docs_df = documents(spark, EDGE_CASE_ROWS)
    result_df = find_contamination(docs_df, benchmark(spark, items))
    rows = to_sorted_tuples(result_df, "doc_id", "n_hit", "item_ids", "contaminated")
    assert len(rows) == len(EDGE_CASE_ROWS)
    expected = [
        (4, 20, ["1"], False),
        (5, 60, [], True),
        (5, 60, [], True),
        (6, 60, [], True),
    ]
    assert [row for row in rows if row[1] or row[3]] == expected
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
    assert find_contamination(documents(spark, []), benchmark(spark, items)).isEmpty()


def test_sample_matches_sql(spark, sample):
    expected = run_corpus_sql(BENCHMARK_HITS_SQL, sample)
    result_df = benchmark_contamination(spark, sample)
    assert to_sorted_tuples(result_df, *expected.column_names) == to_sorted_tuples(
        expected
    )

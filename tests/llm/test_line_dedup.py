import random
from fractions import Fraction

import pytest

from offerlake.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    split_words,
)
from tests.support import to_sorted_tuples


def brute_force_dedup_lines(texts, threshold):
    seen_word_sets, result = [], []
    for doc_id, text in enumerate(texts):
        retained_lines = []
        for line in text.split("\n"):
            words = set(split_words(line))
            overlaps = ((len(words & other), len(other)) for other in seen_word_sets)
            if not words or all(
                n < threshold * (len(words) + size - n) for n, size in overlaps if n
            ):
                retained_lines.append(line)
            seen_word_sets.append(words)
        result.append((doc_id, "\n".join(retained_lines)))
    return result


def test_removes_later_duplicates_and_preserves_blank_lines(spark):
    texts = {
        9: "a b c d e f\n\nx y",
        3: "a b c d\n \nD c B a a\na b c d e\n\na b c x",
    }
    assert to_sorted_tuples(deduplicate_lines(documents(spark, texts))) == [
        (3, "a b c d\n \n\na b c x", 6, 2),
        (9, "\nx y", 3, 1),
    ]


@pytest.mark.parametrize(
    "threshold, options",
    [("0.8", {"quota": 1, "least_slice": 1}), ("0.5", {}), ("1", {})],
)
def test_line_dedup_matches_brute_force(spark, large_scale, threshold, options):
    rng = random.Random(0)
    lines = [prose(rng.randrange(14), seed, vocabulary=16) for seed in range(300)]
    lines += [f"{prose(9, 1)} number{i}" for i in range(500)]
    for size in (10, 50, 58, 150, 170, 400, 950, 2000, 4200):
        line = prose(size, size)
        for seed in range(6):
            words = replace_random_words(
                line, rng.randrange(size // 8 + 1), seed
            ).split()
            lines.append(" ".join(words[rng.randrange(size // 5) :]))
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    docs_df = documents(spark, list(enumerate(texts))).repartition(3)
    result_df = deduplicate_lines(docs_df, threshold=float(threshold), **options)
    assert to_sorted_tuples(result_df, "doc_id", "text") == brute_force_dedup_lines(
        texts, Fraction(threshold)
    )


def test_preserves_columns_and_drops_emptied_documents_on_edge_cases(spark):
    multiline_text = "\n".join(f"line{i % 70_000}" for i in range(80_000))
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (8, f"{LONG_TEXT} and more\nnew"), (9, multiline_text)]
    )
    deduped_df = drop_repeated_lines(docs_df)
    expected = EDGE_CASE_TEXTS | {
        8: "new",
        9: "\n".join(multiline_text.split("\n")[:70_000]),
    }
    del expected[6]
    assert deduped_df.columns == docs_df.columns
    assert to_sorted_tuples(deduped_df, "doc_id", "text") == sorted(expected.items())


def test_deduplicates_long_single_line_documents(spark):
    texts = [prose(2000, seed) for seed in range(400)]
    near_duplicates = [
        replace_random_words(text, 100, seed) for seed, text in enumerate(texts[::40])
    ]
    result_df = deduplicate_lines(
        documents(spark, list(enumerate(texts + near_duplicates)))
    )
    assert to_sorted_tuples(result_df, "doc_id", "n_removed") == [
        (n, int(n >= 400)) for n in range(410)
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).isEmpty()

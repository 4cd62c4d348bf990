import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit

from offerlake.llm import scaled_sketch as sketches
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    prose,
    get_shingles,
)
from tests.support import create_df, records


def build_sketch_pair(spark, text_a, text_b, scale):
    texts_df = create_df(spark, [(text_a, text_b)], "a string, b string")
    return texts_df.select(
        *(sketches.sketch(name, scale=scale).alias(name) for name in "ab")
    )


def test_estimates_are_exact_at_scale_one(spark):
    text_a = prose(300, 1)
    text_b = replace_random_words(prose(200, 1), 9, 0)
    shingles_a = set(get_shingles(text_a))
    shingles_b = set(get_shingles(text_b))
    metrics = sketches.jaccard_similarity("a", "b"), sketches.containment("b", "a")
    merged = sketches.merge_sketches("a", "b")["hashes"]
    result_df = build_sketch_pair(spark, text_a, text_b, 1).select(
        *metrics, F.size(merged)
    )
    shared = len(shingles_a & shingles_b)
    union = len(shingles_a | shingles_b)
    assert tuple(result_df.first()) == pytest.approx(
        (shared / union, shared / len(shingles_b), union)
    )


def test_containment_detects_short_text_in_long_text(spark):
    half_copied = f"{' '.join(LONG_TEXT.split()[-1500:])} {prose(1500, 3)}"
    metrics = (
        sketches.containment("a", "b"),
        sketches.jaccard_similarity("a", "b"),
        F.size("b.hashes"),
    )
    containment, jaccard, size = (
        build_sketch_pair(spark, half_copied, LONG_TEXT, 8).select(*metrics).first()
    )
    assert containment == pytest.approx(0.5, abs=0.08) and jaccard < 0.01
    assert size == pytest.approx(200_000 / 8, rel=0.03)


def test_downsampled_sketch_matches_sketch_built_from_text(spark):
    docs = documents(spark, [(1, prose(2000, 1))])
    downsampled = sketches.downsample_sketch(sketches.sketch("text", scale=4), 50)
    derived, direct = docs.select(
        downsampled, sketches.sketch("text", scale=50)
    ).first()
    assert (
        derived == direct
        and direct.hashes == sorted(set(direct.hashes))
        and direct.hashes
    )


def test_sketches_distinguish_short_texts(spark):
    rows = [
        (prose(n_words, seed), prose(n_words, -seed))
        for n_words in (1, 7, 30)
        for seed in (3, 4, 5)
    ]
    sketch_a, sketch_b = map(sketches.sketch, "ab")
    extended_a = sketches.sketch(concat("a", lit(" more")))
    metrics = sketches.jaccard_similarity(
        sketch_a, sketch_b
    ), sketches.jaccard_similarity(sketch_a, extended_a)
    unrelated, related = zip(
        *create_df(spark, rows, "a string, b string").select(*metrics).collect()
    )
    assert (
        set(unrelated) == {0} and related[3:6] == (0.75,) * 3 and min(related[6:]) > 0.8
    )


def test_merge_keeps_hashes_below_lower_threshold(spark):
    pair_df = build_sketch_pair(spark, prose(25, 1), prose(900, 2), 8)
    short, long, merged = pair_df.select(
        "a", "b", sketches.merge_sketches("a", "b")
    ).first()
    assert short.threshold > long.threshold == merged.threshold
    assert merged.hashes == sorted(
        n for n in short.hashes + long.hashes if n < long.threshold
    )


def test_handles_edge_case_documents(spark):
    sketches_df = sketches.sketch_documents(documents(spark, EDGE_CASE_ROWS))
    self_similarity = sketches.jaccard_similarity("sketch", "sketch")
    extra_columns = {
        "written": sketches.format_sketch("sketch"),
        "own": self_similarity,
    }
    rows = records(sketches_df.withColumns(extra_columns))
    formatted = {row["doc_id"]: row["written"] for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) and {row["own"] for row in rows} == {1}
    assert formatted[1] == formatted[2] == formatted[3] != formatted[5] == formatted[6]
    assert [doc_id for doc_id, text in formatted.items() if text.startswith("[]")] == [
        1,
        2,
        3,
    ]
    assert sketches.sketch_documents(documents(spark, [])).isEmpty()

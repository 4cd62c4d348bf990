from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from offerlake.llm.arrays import mix64
from offerlake.llm.dart_minhash import dart_signatures
from offerlake.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from offerlake.session import BROADCAST_BYTES
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    prose,
    get_shingles,
)
from tests.support import get_physical_plan, settings, to_sorted_tuples


def brute_force_classes(texts):
    shingle_counts = [Counter(get_shingles(text)) for text in texts]
    class_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_counts), 2):
        overlap = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        if 5 * overlap >= 4 * (left.total() + right.total() - overlap):
            min_id, max_id = sorted((class_ids[i], class_ids[j]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return list(enumerate(class_ids))


@pytest.mark.parametrize(
    "elements, scale", [(1, 1), (30, 0.001), (30, 500), (20_000, 2)]
)
def test_signatures_approximate_weighted_jaccard(elements, scale):
    weights = np.random.default_rng(elements).uniform(0.1, 1, (2, elements)) * scale
    hashes = np.tile(mix64(np.arange(elements, dtype=np.uint64)), 2)
    left_sig, right_sig = dart_signatures(
        hashes, weights.ravel(), np.arange(3) * elements, 4000
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (left_sig == right_sig).mean() == pytest.approx(similarity, abs=0.03)


def test_signature_is_independent_of_other_sets_in_batch():
    hashes = mix64(np.arange(50, dtype=np.uint64))
    weights = np.arange(1, 51)
    signatures = dart_signatures(hashes, weights, np.array([0, 3, 3, 50]), 64)
    assert (
        signatures[0] == dart_signatures(hashes[:3], weights[:3], np.array([0, 3]), 64)
    ).all()
    assert signatures[0].all() and not signatures[1].any()


@pytest.mark.parametrize("block_docs", [512, 4])
def test_classes_match_brute_force(spark, large_scale, block_docs):
    base_text = prose(150, 1)
    shared_prefix = prose(100, 2)
    revisions = [prose(200, 3)]
    for step in range(8):
        revisions.append(replace_random_words(revisions[-1], 3, step))
    texts = [
        *(f"{shared_prefix} {prose(15 + seed, 100 + seed)}" for seed in range(30)),
        *(replace_random_words(base_text, 5 - seed % 5, seed) for seed in range(40)),
        *revisions,
        f"{shared_prefix} {prose(44, 129)} and more",
        base_text.upper().replace(" ", "\n"),
        base_text,
        "la " * 100,
        "la " * 90,
        "la " * 20,
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    classes_df = near_duplicate_classes(
        documents(spark, list(enumerate(texts))), block_docs=block_docs
    )
    assert to_sorted_tuples(classes_df, "doc_id", "class_id") == brute_force_classes(
        texts
    )


def test_keeps_lowest_doc_id_per_class_on_edge_cases(spark):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (8, f"{LONG_TEXT} and an ending")])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_sorted_tuples(deduped_df, "doc_id") == [
        (-(2**63),),
        (1,),
        (4,),
        (5,),
        (7,),
        (2**63 - 1,),
    ]


def test_empty_input_returns_no_classes(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()


def test_shuffles_texts_only_when_duplicates_exceed_broadcast_threshold(spark):
    docs_df = documents(spark, {1: prose(50, 1), 2: prose(50, 1), 3: prose(50, 3)})
    for threshold, expect_shuffle in (("1000", False), ("1", True)):
        conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            BROADCAST_BYTES: threshold,
        }
        with settings(spark, conf):
            deduped_df = drop_near_duplicates(docs_df)
            assert (
                "hashpartitioning" in get_physical_plan(deduped_df)
            ) == expect_shuffle
            assert to_sorted_tuples(deduped_df, "doc_id") == [(1,), (3,)]

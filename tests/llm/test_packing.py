import random
from collections import defaultdict

import numpy as np

from offerlake.llm.packing import (
    SEQUENCE_COSTS,
    pack_best_fit,
    fill_sequences,
    pack_documents,
    pack_lengths,
)
from tests.llm.support import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents
from tests.support import create_df, records


def test_best_fit_minimizes_remaining_capacity():
    assert pack_best_fit([7, 4, 4, 2], {10: 1}) == [
        (0, 10, 0),
        (1, 10, 0),
        (1, 10, 4),
        (1, 10, 8),
    ]


def test_best_fit_opens_cheapest_bin_and_shrinks_to_fit():
    costs = {4: 6, 8: 9, 16: 20}
    assert pack_best_fit([12, 5, 4, 3], costs) == [
        (0, 16, 0),
        (1, 8, 0),
        (0, 16, 12),
        (1, 8, 5),
    ]
    assert pack_best_fit([6, 6, 6, 1], {6: 7, 10: 10}) == [
        (0, 10, 0),
        (1, 6, 0),
        (2, 6, 0),
        (0, 10, 6),
    ]


def test_packs_each_token_exactly_once_with_low_padding(spark):
    rng = random.Random(0)
    lengths = {doc_id: int(rng.lognormvariate(6.3, 1.1)) + 1 for doc_id in range(3000)}
    rows = [*lengths.items(), (-1, 0), (-2, None), (-3, 2 * 8192)]
    lengths_df = create_df(spark, rows, "doc_id bigint, n_tokens int")
    plan = records(pack_lengths(lengths_df, pieces_per_group=1000))
    tokens_per_sequence = defaultdict(int)
    tokens_per_doc = defaultdict(int)
    for chunk in sorted(plan, key=lambda chunk: chunk["offset"]):
        assert (
            chunk["offset"]
            == tokens_per_sequence[chunk["sequence_id"], chunk["capacity"]]
        )
        tokens_per_sequence[chunk["sequence_id"], chunk["capacity"]] += chunk[
            "n_tokens"
        ]
    for chunk in sorted(plan, key=lambda chunk: chunk["start"]):
        assert (
            chunk["start"] == tokens_per_doc[chunk["doc_id"]]
            and chunk["start"] % 8192 == 0
        )
        tokens_per_doc[chunk["doc_id"]] += chunk["n_tokens"]
    assert tokens_per_doc == lengths | {-3: 2 * 8192}
    for (_, capacity), n_tokens in tokens_per_sequence.items():
        assert capacity == min(
            length for length in SEQUENCE_COSTS if length >= n_tokens
        )
    assert sum(tokens_per_sequence.values()) > 0.99 * sum(
        capacity for _, capacity in tokens_per_sequence
    )


def test_edge_case_documents_round_trip_through_packing(spark, vocabulary, ids_of):
    token_ids = {
        doc_id: np.array(ids_of(text), "<u4").tobytes()
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    plan_df = pack_documents(documents(spark, EDGE_CASE_ROWS), vocabulary)
    sequences_df = fill_sequences(
        plan_df, create_df(spark, list(token_ids.items()), "doc_id bigint, ids binary")
    )
    sequences = {row["sequence_id"]: row["ids"] for row in records(sequences_df)}
    recovered = defaultdict(bytes)
    for chunk in sorted(records(plan_df), key=lambda chunk: chunk["start"]):
        sequence = sequences[chunk["sequence_id"]]
        assert len(sequence) == 4 * chunk["capacity"]
        recovered[chunk["doc_id"]] += sequence[4 * chunk["offset"] :][
            : 4 * chunk["n_tokens"]
        ]
    assert recovered == token_ids
    assert pack_documents(documents(spark, []), vocabulary).isEmpty()

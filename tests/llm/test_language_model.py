import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlake.llm.language_model import LanguageModel
from offerlake.llm.ppm import ContextTrie, extract_ngrams
from offerlake.llm.queries import (
    apply_language_model,
    score_by_partial_matching,
    train_language_model,
)
from offerlake.llm.queries_sql import UNIGRAM_SCORES_SQL
from tests.llm.support import (
    EDGE_CASE_ROWS,
    run_corpus_sql,
    documents,
    prose,
    split_words,
)
from tests.support import records, to_sorted_tuples


def build_reference_scorer(train_texts, order):
    """Build a reference PPM scorer using per-context counts and a set of excluded bytes."""

    def get_ngrams(text):
        data = b"\n" * order + b" ".join(split_words(text)) + b"\n"
        return [(data[i - order : i], data[i]) for i in range(order, len(data))]

    counts = defaultdict(Counter)
    for context, byte in (ngram for text in train_texts for ngram in get_ngrams(text)):
        for backoff in range(order + 1):
            counts[context[backoff:]][byte] += 1

    def get_probability(context, byte):
        excluded, escape_prob = set(), 1.0
        for backoff in range(order + 1):
            byte_counts = {
                b: n for b, n in counts[context[backoff:]].items() if b not in excluded
            }
            if byte in byte_counts:
                return (
                    escape_prob * (byte_counts[byte] - 0.5) / sum(byte_counts.values())
                )
            if byte_counts:
                escape_prob *= len(byte_counts) / 2 / sum(byte_counts.values())
            excluded |= byte_counts.keys()
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        math.log10(get_probability(*ngram)) for ngram in get_ngrams(text)
    )


@given(st.lists(st.text("abc", max_size=12)), st.text("abcd", min_size=3, max_size=3))
@settings(deadline=None)
def test_probabilities_sum_to_one_for_any_context(train_texts, context):
    ngrams, _ = extract_ngrams([text.encode() for text in train_texts], 3)
    trie = ContextTrie().grown(*np.unique(ngrams, return_counts=True), 3)
    continuations = (int.from_bytes(context.encode()) << 8) + np.arange(256)
    assert (10 ** trie.log_probabilities(continuations)).sum() == pytest.approx(1)


@pytest.mark.parametrize("order, broadcast_keys", [(5, 10**6), (5, 40), (1, 0)])
def test_scores_match_reference_model(spark, order, broadcast_keys):
    train_texts = [prose(80, seed, vocabulary=300) for seed in range(20)] + [
        None,
        "Abra  CADABRA",
    ]
    texts = [*train_texts[17:], prose(50, 99, vocabulary=900), "quite unseen ☃", ""]
    model = LanguageModel.train(
        documents(spark, list(enumerate(train_texts))), order=order
    )
    scores_df = model.score(
        documents(spark, list(enumerate(texts))), broadcast_keys=broadcast_keys
    )
    reference_scorer = build_reference_scorer(train_texts, order)
    token_counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    smoothed_total = token_counts.total() + 0.5 * (len(token_counts) + 1)
    assert len(rows := records(scores_df)) == len(texts)
    for row in rows:
        counts = [
            token_counts[token] for token in [*split_words(texts[row["doc_id"]]), None]
        ]
        assert row["score"] == pytest.approx(reference_scorer(texts[row["doc_id"]]))
        assert row["base_score"] == pytest.approx(
            sum(math.log10((n + 0.5) / smoothed_total) for n in counts)
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(counts),
            sum(map(bool, counts)),
        )


def test_scores_every_edge_case_document(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    rows = records(LanguageModel.train(docs_df).score(docs_df))
    expected = Counter(
        (doc_id, len(split_words(text)) + 1) for doc_id, text in EDGE_CASE_ROWS
    )
    assert Counter((row["doc_id"], row["n_known"]) for row in rows) == expected
    assert all(-math.inf < row["score"] < 0 for row in rows)


def test_saved_model_scores_new_corpus(spark, tmp_path):
    train_text = prose(200, 1, vocabulary=50)
    eval_text = prose(30, 2, vocabulary=80)
    train_dir, eval_dir, model_dir = (
        f"{tmp_path}/{name}" for name in ("old", "new", "model")
    )
    documents(spark, {1: train_text}).write.parquet(f"{train_dir}/documents.parquet")
    documents(spark, {2: eval_text}).write.parquet(f"{eval_dir}/documents.parquet")
    with pytest.raises(FileNotFoundError):
        LanguageModel.load(spark, model_dir)
    train_language_model(spark, train_dir, model_dir)
    expected = pytest.approx(build_reference_scorer([train_text], 5)(eval_text))
    assert to_sorted_tuples(
        apply_language_model(spark, eval_dir, model_dir), "doc_id", "score"
    ) == [(2, expected)]


def test_empty_training_set_gives_uniform_byte_distribution(spark):
    model = LanguageModel.train(documents(spark, []))
    assert model.score(
        documents(spark, [(1, "ab")])
    ).first().bits_per_byte == pytest.approx(8)
    assert model.score(documents(spark, [])).isEmpty()


def test_sample_scores_match_sql_and_held_out_bits_per_byte_is_low(spark, sample):
    scores = score_by_partial_matching(spark, sample).toArrow()
    expected = run_corpus_sql(UNIGRAM_SCORES_SQL, sample)
    assert to_sorted_tuples(scores, *expected.column_names) == list(
        map(pytest.approx, to_sorted_tuples(expected))
    )
    assert (
        np.median([row["bits_per_byte"] for row in records(scores) if row["held_out"]])
        < 2.6
    )

import numpy as np
import pytest

from offerlake.llm.additive_model import AdditiveModel
from offerlake.llm.quality import QualityClassifier
from offerlake.llm.queries import (
    apply_quality_model,
    classify_quality,
    train_quality_model,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, prose, table_rows
from tests.support import create_df, records, to_sorted_tuples


def labels(spark, rows):
    return create_df(spark, rows, "doc_id bigint, quality int")


def test_main_effects_learn_nonlinearity_and_pairwise_terms_learn_interactions():
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 4))

    def fit_and_evaluate(targets, pairs):
        model = AdditiveModel.fit(
            features[:4000], targets[:4000].astype(float), pairs=pairs
        )
        return (
            model,
            ((model.probabilities(features[4000:]) > 0.5) == targets[4000:]).mean(),
        )

    assert fit_and_evaluate(abs(features[:, 2]) < 0.4, pairs=0)[1] > 0.98
    opposite_signs = features[:, 1] * features[:, 3] < 0
    assert fit_and_evaluate(opposite_signs, pairs=0)[1] < 0.6
    model, accuracy = fit_and_evaluate(opposite_signs, pairs=1)
    assert accuracy > 0.95 and (1, 3) in model.tables


def test_held_out_accuracy(spark, sample):
    true_labels = {
        row["doc_id"]: row["quality"] for row in table_rows(sample, "labels")
    }
    scored = records(classify_quality(spark, sample))
    assert len(scored) == len(table_rows(sample, "documents"))
    for label in (0, 1):
        held_out = [
            row
            for row in scored
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out]) >= 0.9


def test_handles_edge_case_labels_and_documents(spark):
    clean_rows = [(100 + seed, prose(40 + seed, seed)) for seed in range(30)]
    spam_rows = [(200 + seed, "BUY!! " * (40 + seed)) for seed in range(30)]
    label_rows = [(doc_id, int(doc_id < 200)) for doc_id, _ in clean_rows + spam_rows]
    label_rows += [(100, 1), (101, None), (None, 0), (999, 0), (1, 0), (5, 1)]
    docs = documents(spark, [*clean_rows, *spam_rows, *EDGE_CASE_ROWS])
    classifier = QualityClassifier.fit(
        docs, labels(spark, label_rows), training_rows=50
    )
    scores = to_sorted_tuples(docs.select("doc_id", classifier.score()))
    assert len(scores) == 60 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2] and dict(scores)[5] == dict(scores)[6]
    filtered_df = classifier.keep_good(docs.filter("doc_id BETWEEN 100 AND 300"))
    assert (
        filtered_df.columns == docs.columns
        and to_sorted_tuples(filtered_df, "doc_id", "text") == clean_rows
    )


def test_loaded_classifier_scores_and_filters_like_fitted_classifier(spark, tmp_path):
    clean_rows = [(seed, prose(40 + seed, seed)) for seed in range(20)]
    docs = documents(spark, [*clean_rows, *((n, "BUY!! " * n) for n in range(20, 40))])
    labels_df = labels(spark, [(n, int(n < 20)) for n in range(40)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    model_dir = f"{tmp_path}/model"
    with pytest.raises(FileNotFoundError):
        QualityClassifier.load(spark, model_dir)
    train_quality_model(spark, str(tmp_path), model_dir)
    fitted = QualityClassifier.fit(docs, labels_df)
    loaded = QualityClassifier.load(spark, model_dir)
    assert to_sorted_tuples(docs.select(loaded.score())) == to_sorted_tuples(
        docs.select(fitted.score())
    )
    assert (
        to_sorted_tuples(
            apply_quality_model(spark, str(tmp_path), model_dir), "doc_id", "text"
        )
        == clean_rows
    )


def test_load_rejects_model_with_mismatched_features(spark, tmp_path):
    (tmp_path / "quality_model.json").write_text(
        '{"features": ["retired"], "model": {}}'
    )
    with pytest.raises(ValueError, match="other features"):
        QualityClassifier.load(spark, str(tmp_path))


def test_classifier_without_training_data_rejects_nothing(spark):
    classifier = QualityClassifier.fit(documents(spark, []), labels(spark, [(1, 0)]))
    assert set(
        to_sorted_tuples(documents(spark, EDGE_CASE_ROWS).select(classifier.score()))
    ) == {(0.5,)}
    assert classifier.keep_good(documents(spark, [])).isEmpty()

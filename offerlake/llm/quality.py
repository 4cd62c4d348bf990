"""Classify document quality with an additive model over surface-level text features."""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, xxhash64

from offerlake.llm.additive_model import AdditiveModel
from offerlake.llm.corpus import select_id_and_text
from offerlake.llm.text_features import FEATURE_NAMES, extract_text_features
from offerlake.sources.lake import read_text_file, write_text_file

KEEP_THRESHOLD = 0.3

_MODEL_FILE = "quality_model.json"


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability, from 0 to 1, that a text would be labelled high quality."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, *, training_rows: int = 30_000
    ) -> "QualityClassifier":
        """Train on the ``quality`` label (0 or 1) of each ``doc_id`` in ``labels``.

        At most ``training_rows`` labelled documents are sampled by id hash, and only their features
        are collected to the driver. Labels with a null id, a null value or no matching document are
        ignored, and multiple labels for one id are averaged. Duplicate documents count once. If
        there are no usable labels, every text scores 0.5.
        """
        docs = select_id_and_text(docs)
        targets = labels.groupBy("doc_id").agg(avg("quality").alias("label")).dropna()
        sample = (
            targets.join(docs.select("doc_id"), "doc_id", "left_semi")
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(training_rows)
        )

        @arrow_udf("array<double>")
        def extract_features(texts: pa.Array) -> pa.Array:
            vectors = pa.FixedSizeListArray.from_arrays(
                extract_text_features(texts).ravel(), len(FEATURE_NAMES)
            )
            return vectors.cast(pa.list_(pa.float64()))

        examples = (
            docs.join(broadcast(sample), "doc_id")
            .select("doc_id", "label", extract_features("text").alias("features"))
            .groupBy("doc_id", "label")
            .agg(F.max("features").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        features = np.array(examples["features"].to_pylist()).reshape(
            -1, len(FEATURE_NAMES)
        )
        return cls(AdditiveModel.fit(features, examples["label"].to_numpy()))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "QualityClassifier":
        """Load a classifier from ``model_dir`` and check that it uses the current feature set."""
        if not (text := read_text_file(spark, f"{model_dir}/{_MODEL_FILE}")):
            raise FileNotFoundError(f"No quality classifier was saved in {model_dir}.")
        payload = json.loads(text)
        if payload["features"] != list(FEATURE_NAMES):
            raise ValueError(
                f"The classifier in {model_dir} was fitted to other features."
            )
        return cls(AdditiveModel.from_lists(**payload["model"]))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the lookup tables as JSON so that later crawls are scored consistently."""
        payload = {"features": list(FEATURE_NAMES), "model": self.model.as_lists()}
        write_text_file(spark, f"{model_dir}/{_MODEL_FILE}", json.dumps(payload))

    def score(self, text: Column | str = "text") -> Column:
        """Score each full text independently, treating null as an empty string."""
        model = self.model

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(model.probabilities(extract_text_features(texts)))

        return quality(text)

    def keep_good(
        self, docs: DataFrame, threshold: float = KEEP_THRESHOLD
    ) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, preserving all columns.

        Rows are scored independently, including duplicates and rows without an id.
        """
        return docs.filter(self.score() >= threshold)

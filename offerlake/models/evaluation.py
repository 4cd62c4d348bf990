"""Out-of-fold predictions and model evaluation reports."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import Model
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, when, xxhash64

from offerlake.sources.lake import replace_table, table_path

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

NUM_FOLDS = 4

# Models evaluated with a time-based split train on data before this cutoff.
HOLD_OUT_FROM = datetime(2024, 1, 21, tzinfo=UTC)


def cross_fit(
    df: DataFrame,
    *,
    key: str,
    label: str,
    fit: Callable[[DataFrame], Model],
    outputs: dict[str, Column],
    untrained: dict[str, Column],
    model_path: str,
) -> DataFrame:
    """Add the ``outputs`` columns, computed from out-of-fold predictions to avoid label leakage.

    Labelled rows are split into folds by ``key``, and each fold is scored by a model trained on the
    other folds. Unlabelled rows are scored by a model trained on all labelled rows, which is saved
    to ``model_path``. Folds with no training data fall back to the ``untrained`` values.
    """
    has_label = col(label).isNotNull()
    fold = when(has_label, pmod(xxhash64(key), NUM_FOLDS)).otherwise(NUM_FOLDS)
    non_empty_folds = {
        row[0] for row in df.filter(has_label).select(fold).distinct().collect()
    }

    def predict_fold(fold_index: int) -> DataFrame:
        held_out = df.filter(fold == fold_index)
        if not non_empty_folds - {fold_index}:
            return held_out.withColumns(untrained)
        model = fit(df.filter(has_label & (fold != fold_index)))
        if fold_index == NUM_FOLDS:
            model.write().overwrite().save(model_path)
        return (
            model.transform(held_out).withColumns(outputs).select(*df.columns, *outputs)
        )

    return reduce(
        DataFrame.unionByName,
        fit_in_parallel(df.sparkSession, predict_fold, NUM_FOLDS + 1),
    )


def fit_in_parallel(
    spark: SparkSession, fit: Callable[[int], Result], num_fits: int
) -> list[Result]:
    """Run ``fit`` concurrently over ``range(num_fits)`` so short Spark jobs share the cluster."""
    with ThreadPoolExecutor(num_fits) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), i)
            for i in range(num_fits)
        ]
    return [future.result() for future in futures]


def area_under_roc(df: DataFrame, score_col: str, label: Column) -> float:
    """Compute the ROC AUC of ``score_col`` against the boolean ``label``."""
    scores_and_labels = df.select(
        col(score_col).alias("rawPrediction"), label.cast("double").alias("label")
    )
    return BinaryClassificationEvaluator().evaluate(scores_and_labels.dropna())


def write_metrics_report(metrics: DataFrame, folder: str, model_name: str) -> None:
    """Write a single row of evaluation metrics to ``<model_name>_report`` and log it."""
    report = replace_table(metrics, table_path(folder, f"{model_name}_report"))
    logger.info("Quality of %s: %s", model_name, report.first().asDict())

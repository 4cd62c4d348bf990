"""Predict subscriber age and gender from browsing categories."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, median

from offerlake.functions.demographics import OLDEST, YOUNGEST, known_gender, clean_age
from offerlake.models.evaluation import area_under_roc, cross_fit, write_metrics_report
from offerlake.models.interests import InterestSpace
from offerlake.sources.lake import read_table, table_path
from offerlake.workspace import materialize, resolve_output_folder

_DAMPING_EVENTS = 5
_REGULARIZATION = 0.01
_MAX_ITERATIONS = 15
_DEFAULT_AGE = 35.0


def infer_subscriber_age(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each browsing subscriber's age using ridge regression on category shares.

    The metrics report compares the held-out error with a baseline that predicts the median age.
    """
    folder = resolve_output_folder(spark, output_dir)
    features_df = _subscribers(
        spark, data_dir, folder, "age", clean_age("age").alias("known_age")
    )
    ridge = LinearRegression(labelCol="known_age", regParam=_REGULARIZATION)
    predictions_df = cross_fit(
        features_df,
        key="msisdn",
        label="known_age",
        fit=ridge.fit,
        outputs={"predicted_age": _predicted_age()},
        untrained={"predicted_age": lit(_DEFAULT_AGE)},
        model_path=f"{folder}/age_model",
    ).select("msisdn", "events", "known_age", "predicted_age")

    known_age = col("known_age")
    median_age = lit(features_df.agg(median(known_age)).first()[0])
    metrics_df = predictions_df.agg(
        count(known_age).alias("labels"),
        avg(F.abs(known_age - col("predicted_age"))).alias("mean_absolute_error"),
        avg(F.abs(known_age - median_age)).alias("baseline_error"),
    )
    write_metrics_report(metrics_df, folder, "age")
    return predictions_df


def infer_subscriber_gender(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict ``p_female`` for each subscriber using logistic regression on category shares."""
    folder = resolve_output_folder(spark, output_dir)
    gender = known_gender("gender").alias("known_gender")
    is_female = col("known_gender") == "Female"
    features_df = _subscribers(spark, data_dir, folder, "gender", gender)
    logistic = LogisticRegression(
        family="binomial", regParam=_REGULARIZATION, maxIter=_MAX_ITERATIONS
    )
    predictions_df = cross_fit(
        features_df.withColumn("label", is_female.cast("double")),
        key="msisdn",
        label="label",
        fit=logistic.fit,
        outputs={"p_female": _p_female()},
        untrained={"p_female": lit(0.5)},
        model_path=f"{folder}/gender_model",
    ).select("msisdn", "known_gender", "p_female")

    auc = lit(area_under_roc(predictions_df, "p_female", is_female)).alias(
        "area_under_roc"
    )
    write_metrics_report(
        features_df.agg(count("known_gender").alias("labels"), auc), folder, "gender"
    )
    return predictions_df


def score_age(events_df: DataFrame, model_dir: str) -> DataFrame:
    """Return ``predicted_age`` per subscriber using the model saved by ``infer_subscriber_age``."""
    model = LinearRegressionModel.load(f"{model_dir}/age_model")
    predictions_df = model.transform(
        _vectorize_with_stored_features(events_df, model_dir, "age")
    )
    return predictions_df.select("msisdn", _predicted_age().alias("predicted_age"))


def score_gender(events_df: DataFrame, model_dir: str) -> DataFrame:
    """Return ``p_female`` per subscriber using the model saved by ``infer_subscriber_gender``."""
    model = LogisticRegressionModel.load(f"{model_dir}/gender_model")
    predictions_df = model.transform(
        _vectorize_with_stored_features(events_df, model_dir, "gender")
    )
    return predictions_df.select("msisdn", _p_female().alias("p_female"))


def _subscribers(
    spark: SparkSession, data_dir: str, folder: str, model_name: str, label: Column
) -> DataFrame:
    events_df = read_table(spark, data_dir, "dpi_events")
    feature_space = InterestSpace.of(events_df)
    feature_space.save(table_path(folder, f"{model_name}_categories"))
    labels_df = read_table(spark, data_dir, "crm_data").select("msisdn", label)
    return materialize(
        feature_space.vectors(events_df, _DAMPING_EVENTS).join(
            labels_df, "msisdn", "left"
        )
    )


def _vectorize_with_stored_features(
    events_df: DataFrame, folder: str, model_name: str
) -> DataFrame:
    feature_space = InterestSpace.load(
        events_df.sparkSession, table_path(folder, f"{model_name}_categories")
    )
    return feature_space.vectors(events_df, _DAMPING_EVENTS)


def _predicted_age() -> Column:
    return greatest(least("prediction", lit(OLDEST)), lit(YOUNGEST))


def _p_female() -> Column:
    return vector_to_array("probability")[1]

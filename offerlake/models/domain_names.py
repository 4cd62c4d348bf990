"""Domain category classification from domain name text."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    concat,
    count,
    lit,
    lower,
    regexp_extract_all,
)

from offerlake.functions.text import blank_to_null, is_non_empty
from offerlake.models.evaluation import cross_fit, write_metrics_report
from offerlake.sources.lake import read_table
from offerlake.workspace import materialize, resolve_output_folder

_WORD_PATTERN = r"(\p{L}+)"
_CHAR_5GRAM_PATTERN = r"(?=(\p{L}{5}))"
_NUM_FEATURES = 1 << 14
_SMOOTHING = 0.5


def classify_domain_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each catalogued or visited domain's category using naive Bayes on name tokens."""
    folder = resolve_output_folder(spark, output_dir)
    known_category = col("known_category")
    visited_domains = read_table(spark, data_dir, "dpi_events").select("domain")
    domains = materialize(
        read_table(spark, data_dir, "domain_data")
        .unionByName(visited_domains, allowMissingColumns=True)
        .filter(is_non_empty("domain"))
        .groupBy("domain")
        .agg(F.max(blank_to_null("category")).alias("known_category"))
    )
    fallback_category = lit(domains.agg(F.min(known_category)).first()[0]).cast(
        "string"
    )
    scored = cross_fit(
        domains.withColumn("parts", _domain_tokens()),
        key="domain",
        label="known_category",
        fit=_fit,
        outputs={
            "predicted_category": col("predicted_category"),
            "confidence": _confidence(),
        },
        untrained={"predicted_category": fallback_category, "confidence": lit(0.0)},
        model_path=f"{folder}/domain_name_model",
    )
    scored = materialize(scored.drop("parts"))
    is_correct = (known_category == col("predicted_category")).cast("double")
    metrics = scored.agg(
        count(known_category).alias("labels"), avg(is_correct).alias("accuracy")
    )
    write_metrics_report(metrics, folder, "domain_name")
    return scored


def score_domain_names(domains: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_category`` and ``confidence`` using the saved ``classify_domain_names`` model."""
    model = PipelineModel.load(f"{model_dir}/domain_name_model")
    scored = model.transform(domains.withColumn("parts", _domain_tokens()))
    return scored.select(
        *domains.columns, "predicted_category", _confidence().alias("confidence")
    )


def _fit(labelled: DataFrame) -> PipelineModel:
    stages = [
        StringIndexer(
            inputCol="known_category", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="parts",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=_SMOOTHING),
    ]
    indexer, *scoring_stages = Pipeline(stages=stages).fit(labelled).stages
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    return PipelineModel([*scoring_stages, label_converter])


def _domain_tokens() -> Column:
    """Tokenize the domain into words, plus character 5-grams to capture concatenated words."""
    domain = lower("domain")
    return concat(
        *(
            regexp_extract_all(domain, lit(pattern))
            for pattern in (_WORD_PATTERN, _CHAR_5GRAM_PATTERN)
        )
    )


def _confidence() -> Column:
    return array_max(vector_to_array("probability"))

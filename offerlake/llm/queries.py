"""Jobs that run each operator on a directory of tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from offerlake.llm.corpus import validation_fold, read_corpus, read_repartitioned
from offerlake.llm.decontamination import find_contamination
from offerlake.llm.extraction import extract_main_text
from offerlake.llm.language_model import LanguageModel
from offerlake.llm.line_dedup import deduplicate_lines
from offerlake.llm.near_duplicates import near_duplicate_classes
from offerlake.llm.packing import pack_documents
from offerlake.llm.passages import remove_repeated_passages
from offerlake.llm.quality import KEEP_THRESHOLD, QualityClassifier
from offerlake.llm.scaled_sketch import sketch_documents
from offerlake.llm.token_store import TokenStore
from offerlake.llm.tokenizing import Vocabulary
from offerlake.workspace import resolve_output_folder

_QUALITY_TEST_FOLD = 0
_LANGUAGE_TEST_FOLD = 1


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    return extract_main_text(read_repartitioned(spark, data_dir, "pages"))


def score_by_partial_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document log probabilities under PPM and unigram models trained on four folds."""
    docs = read_repartitioned(spark, data_dir)
    held_out = validation_fold() == _LANGUAGE_TEST_FOLD
    model = LanguageModel.train(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def train_language_model(spark: SparkSession, data_dir: str, model_dir: str) -> None:
    """Train a PPM model on all documents and save it."""
    LanguageModel.train(read_repartitioned(spark, data_dir)).save(model_dir)


def apply_language_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Compute each document's log probability under a saved PPM model."""
    return LanguageModel.load(spark, model_dir).score(
        read_repartitioned(spark, data_dir)
    )


def classify_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(read_repartitioned(spark, data_dir))


def remove_similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line in the corpus."""
    return deduplicate_lines(read_repartitioned(spark, data_dir))


def store_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    store = TokenStore(spark, resolve_output_folder(spark, output_dir))
    store.write(read_corpus(spark, data_dir, "documents"), Vocabulary.load(spark))
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def remove_copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents and report their sources."""
    return remove_repeated_passages(read_repartitioned(spark, data_dir))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's tokens to positions in training sequences of the allowed lengths."""
    return pack_documents(read_repartitioned(spark, data_dir), Vocabulary.load(spark))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and class, holding one fold out of training."""
    docs = read_repartitioned(spark, data_dir)
    held_out = validation_fold() == _QUALITY_TEST_FOLD
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    score = QualityClassifier.fit(docs, labels).score()
    scores = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scores.withColumn("predicted", (col("score") >= KEEP_THRESHOLD).cast("int"))


def train_quality_model(spark: SparkSession, data_dir: str, model_dir: str) -> None:
    """Train a quality classifier on the labelled documents and save it."""
    labels = read_corpus(spark, data_dir, "labels")
    QualityClassifier.fit(read_repartitioned(spark, data_dir), labels).save(
        spark, model_dir
    )


def apply_quality_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Filter documents with a saved quality classifier. No labels are required."""
    return QualityClassifier.load(spark, model_dir).keep_good(
        read_repartitioned(spark, data_dir)
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's scaled sketch for estimating overlap with other documents."""
    return sketch_documents(read_repartitioned(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, including the matched items and spans."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(read_repartitioned(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


JOBS = (
    extract_page_text,
    score_by_partial_matching,
    train_language_model,
    apply_language_model,
    classify_near_duplicates,
    remove_similar_lines,
    store_token_ids,
    remove_copied_passages,
    pack_sequences,
    classify_quality,
    train_quality_model,
    apply_quality_model,
    fingerprint_documents,
    benchmark_contamination,
)

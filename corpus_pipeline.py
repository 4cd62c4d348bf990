"""Pipeline that turns raw documents into a packing plan for training sequences.

Quality filtering runs first so that a low-quality document is never kept as the first occurrence of
a line or as the representative of a duplicate cluster. Line deduplication runs before
near-duplicate detection so that shared boilerplate does not inflate document similarity. The
remaining documents are decontaminated against the benchmark and packed.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input columns. Handling of nulls, duplicate rows and empty
tables is defined by each stage's underlying operator.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from offerlake.cli import main
from offerlake.llm.corpus import read_corpus, read_repartitioned
from offerlake.llm.decontamination import drop_contaminated
from offerlake.llm.line_dedup import drop_repeated_lines
from offerlake.llm.near_duplicates import drop_near_duplicates
from offerlake.llm.packing import pack_documents
from offerlake.llm.quality import QualityClassifier
from offerlake.llm.tokenizing import Vocabulary
from offerlake.sources.lake import read_text_file, table_path, write_text_file
from offerlake.workspace import self_cleaning

# Marker file written to a stage's table on completion. Holds the input lineage and a unique run ID.
_LINEAGE_NOTE = "_LINEAGE"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels table and drop the documents it rejects."""
    return QualityClassifier.fit(docs, read_corpus(spark, sf_dir, "labels")).keep_good(
        docs
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents left with no words."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark table."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into training sequences."""
    return pack_documents(docs, Vocabulary.load(spark))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    return _run_stages(spark, sf_dir, len(STAGES))


def run_resumably(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Run all stages, checkpointing each to a table named after the stage in ``output_dir``.

    A rerun with the same ``data_dir`` resumes after the last completed stage. If a stage's table is
    missing, that stage and all downstream stages are recomputed. Changes to the files in
    ``data_dir`` are not detected, so use a new output directory when the corpus changes.
    """
    docs = read_repartitioned(spark, data_dir)
    lineage = data_dir.rstrip("/")
    for name, stage_fn in STAGES:
        path = table_path(output_dir, name)
        marker_path = f"{path}/{_LINEAGE_NOTE}"
        if not read_text_file(spark, marker_path).startswith(f"{lineage}\n"):
            stage_fn(spark, docs, data_dir).write.mode("overwrite").parquet(path)
            write_text_file(spark, marker_path, f"{lineage}\n{uuid.uuid4().hex}")
        docs = spark.read.parquet(path)
        lineage = read_text_file(spark, marker_path)
    return docs


@self_cleaning
def _run_stages(spark: SparkSession, sf_dir: str, stages: int) -> DataFrame:
    """Run the first ``stages`` stages, deleting each intermediate once the next is written."""
    docs = (
        _run_stages(spark, sf_dir, stages - 1)
        if stages > 1
        else read_repartitioned(spark, sf_dir)
    )
    _, stage_fn = STAGES[stages - 1]
    return stage_fn(spark, docs, sf_dir)


if __name__ == "__main__":
    main(jobs=[run_resumably])

"""Helpers for reading corpus tables, handling document ids and materializing intermediate results."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, max_by, struct, to_json

from offerlake.session import get_shuffle_partitions
from offerlake.sources.lake import table_path
from offerlake.workspace import materialize_as_table

NUM_FOLDS = 5

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table from a folder."""
    return spark.read.parquet(table_path(folder, table_name))


def read_repartitioned(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning across all cores if it has only a few small files."""
    df = read_corpus(spark, folder, table_name)
    num_cores = spark.sparkContext.defaultParallelism
    num_splits = max(len(df.inputFiles()), df.rdd.getNumPartitions())
    return df.repartition(num_cores) if num_splits < num_cores else df


def validation_fold() -> Column:
    """Return a document's validation fold (0 to 4), derived from a hash of ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that compare documents with each other.

    Rows with a null id are dropped because results cannot reference them. Among duplicates, the row
    whose text sorts last is kept. If the ids are already unique, the table is not shuffled.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_docs
    packed = valid_docs.select("doc_id", struct("*").alias("row"))
    sort_key = struct("row.text", to_json("row"))
    return (
        packed.groupBy("doc_id")
        .agg(max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return docs.select(col("doc_id").cast("long").alias("doc_id"), "text")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and let Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_as_table(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def get_partition_count(
    spark: SparkSession, total_size: float, partition_size: float
) -> int:
    """Return the partitions needed for ``total_size``, at least the shuffle partition count."""
    return max(get_shuffle_partitions(spark), math.ceil(total_size / partition_size))

"""Helpers for expensive per-row computations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_expensive_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns, evaluating each expression only once per row.

    Predicate pushdown copies a projected expression into every downstream filter that references
    it. Generator output is exempt, so the expressions are wrapped in a single-row generator.
    """
    fields = struct(*(expr.alias(name) for name, expr in columns.items()))
    return rows.select("*", inline(array(fields)))


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by a unique key if it has too few partitions to use half of the cores.

    This applies to a few small files or a small micro-batch. A large table is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if 2 * df.rdd.getNumPartitions() < cores else df

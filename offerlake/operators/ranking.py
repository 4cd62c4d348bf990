"""Select the top N rows per group.

Spark plans a ranking followed by a small limit as a window group limit on both sides of the
shuffle, so each task shuffles only its top rows, even for a heavily skewed group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number


def top_ranks(
    df: DataFrame, group_cols: Sequence[str], score_col: str, max_rank: int
) -> DataFrame:
    """Keep rows whose ``rank`` by descending score is at most ``max_rank``. Ties leave gaps."""
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(desc(score_col)))
    return df.withColumn("rank", rank).filter(col("rank") <= max_rank)


def top_rows(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position`` column."""
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= limit)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``."""
    return top_rows(df, keys, order, 1).drop("position")


def head(df: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows overall, with a 1-based ``position`` as the first column.

    Each task keeps only its top rows, so the unpartitioned window sees at most ``limit`` rows.
    """
    position = row_number().over(Window.orderBy(*order))
    return (
        df.orderBy(*order).limit(limit).select(position.alias("position"), *df.columns)
    )

"""Helpers for joining a large fact table to a lookup table with few rows per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from offerlake.session import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    get_setting,
    get_shuffle_partitions,
)

_FIELD_BYTES = 16
_SAMPLED_ROWS_PER_HOT_KEY = 200


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate an upper bound on each row's in-memory size. Supports scalar columns only."""
    size = lit(_FIELD_BYTES * len(df.columns)).cast("long")
    for name, dtype in df.dtypes:
        if dtype.startswith(("array", "map", "struct")):
            raise TypeError(f"Cannot measure the nested column {name}.")
        if dtype.startswith(("string", "binary")):
            size = size + coalesce(octet_length(name), lit(0))
    return size


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the ``BROADCAST_BYTES`` threshold."""
    return size_bytes <= get_setting(spark, BROADCAST_BYTES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Estimate the size of ``df`` and add a broadcast hint if it is within the threshold.

    Larger tables fall back to a shuffle join, where adaptive execution splits skewed partitions.
    """
    size_bytes = df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    return broadcast(df) if fits_broadcast(df.sparkSession, size_bytes) else df


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys that would each overload a task, identified by their hashes.

    They only affect partitioning. Results are the same whichever keys are classified as hot.
    """

    key_types: dict[str, DataType]
    hashes: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Sample to find keys with at least ``HOT_KEY_ROWS`` rows and half an average partition."""
        spark = df.sparkSession
        min_rows = get_setting(spark, HOT_KEY_ROWS)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
        top_counts = (
            df.select(xxhash64(*keys).alias("hash"))
            .sample(fraction, seed=0)
            .rollup("hash")
            .count()
            .filter(col("count") >= min_rows * fraction)
            .orderBy(desc("count"))
            .take(2 * get_shuffle_partitions(spark) + 1)
        )
        counts = dict(top_counts)
        avg_partition_rows = counts.pop(None, 0) / get_shuffle_partitions(spark)
        hashes = tuple(
            key for key, count in counts.items() if 2 * count >= avg_partition_rows
        )
        return cls({key: df.schema[key].dataType for key in keys}, hashes)

    @classmethod
    def none(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Return an empty set of hot keys, for a table that is known to be small."""
        return cls({key: df.schema[key].dataType for key in keys}, ())

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def holds(self) -> Column:
        """Return a predicate matching rows with a hot key, even if stored as a wider type."""
        keys = (col(key).try_cast(dtype) for key, dtype in self.key_types.items())
        return xxhash64(*keys).isin(*self.hashes)

    def join(
        self, facts: DataFrame, lookup: DataFrame, how: str, spread_by: str
    ) -> DataFrame:
        """Join on the key columns, salting hot keys. See ``join_skewed``."""
        if not self:
            return facts.join(lookup, list(self.key_types), how)
        num_salts = when(
            self.holds(), 4 * get_shuffle_partitions(facts.sparkSession)
        ).otherwise(1)
        salted = facts.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
        replicated = lookup.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*self.key_types, "_salt"], how).drop("_salt")


def join_skewed(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: str,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``facts`` to avoid skew.

    Hot keys are salted by the ``spread_by`` column, and only their rows in ``lookup`` are
    replicated. The salt is a hash, so partitioning is deterministic across task retries.
    Spark's own size check decides whether ``lookup`` is broadcast.
    """
    return HotKeys.of(facts, keys).join(facts, lookup, how, spread_by)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """An inner, left, semi or anti join by column names, in which null equals null."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )

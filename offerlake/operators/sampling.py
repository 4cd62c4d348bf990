"""Reproducible random sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    col,
    collect_list,
    explode_outer,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from offerlake.operators.sequences import assign_ids


def sample_distinct_indices(
    taker: str, pool_size: Column, count: int, seed: int
) -> Column:
    """Sample up to ``count`` indices from ``[0, pool_size)`` uniformly without replacement.

    Uses Floyd's algorithm, with a hash of ``seed`` and the ``taker`` column as the random source.
    """

    def append_sample(acc: Column, upper_bound: Column) -> Column:
        index = pmod(xxhash64(lit(seed), taker, upper_bound), upper_bound + 1)
        return array_append(
            acc, when(array_contains(acc, index), upper_bound).otherwise(index)
        )

    pool_size = pool_size.cast("bigint")
    bounds = sequence(greatest(pool_size - count, lit(0)), pool_size - 1)
    return aggregate(
        F.slice(bounds, 1, count), array().cast("array<bigint>"), append_sample
    )


def sample_from_pools(
    recipients: DataFrame,
    items: DataFrame,
    *,
    taker: str,
    pool: str,
    item: str,
    count: int,
    seed: int
) -> DataFrame:
    """Sample up to ``count`` items from each recipient's pool, uniformly without replacement.

    ``taker`` and ``pool`` name the id and pool columns of ``recipients``; ``pool`` and ``item``
    name the columns of ``items``. The result adds ``candidate_count`` and the sorted array
    ``chosen`` for each recipient. Items are indexed once and sampled by index, which avoids a
    cross join and makes a recipient's sample depend only on the seed and the set of items.
    """
    indexed_items = assign_ids(
        items.select(pool, item).distinct(), [pool, item], "number"
    )
    pools = indexed_items.groupBy(pool).agg(
        F.min("number").alias("first_number"), F.count("*").alias("candidate_count")
    )
    pool_size = col("candidate_count")
    return (
        recipients.select(taker, pool)
        .join(pools, pool, "left")
        .withColumn(
            "offset",
            explode_outer(sample_distinct_indices(taker, pool_size, count, seed)),
        )
        .withColumn("number", col("first_number") + col("offset"))
        .join(indexed_items.drop(pool), "number", "left")
        .groupBy(taker, pool, zeroifnull(pool_size).alias("candidate_count"))
        .agg(sort_array(collect_list(item)).alias("chosen"))
    )

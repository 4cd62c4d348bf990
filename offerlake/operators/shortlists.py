"""Select each owner's top N unseen items without scoring every owner-item pair."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, least, lit, sequence, zeroifnull

from offerlake.operators.joins import join_skewed
from offerlake.operators.ranking import top_rows
from offerlake.operators.sequences import assign_ids
from offerlake.session import get_shuffle_partitions
from offerlake.workspace import materialize

_DEPTH_GROWTH_FACTOR = 16
_CHUNK_SIZE = 10_000


def top_unseen_items(
    lists: DataFrame, weights: DataFrame, seen: DataFrame, count: int
) -> DataFrame:
    """Return each ``owner``'s top ``count`` unseen items as ``position``, ``item`` and ``score``.

    ``lists`` holds the ``value`` of each item in a ``list``, and ``weights`` holds each owner's
    positive ``weight`` for some lists. An item's score is its maximum product of weight and value.

    Each owner's lists are scanned by descending value in growing batches, until a list is exhausted
    or has yielded ``count`` items that the owner has not ``seen``. Later items in the list cannot
    outrank those, so the result is exact.
    """
    ranked = assign_ids(
        lists.withColumn("lack", -col("value")), ["list", "lack", "item"], "at"
    )
    list_bounds = ranked.groupBy("list").agg(
        F.min("at").alias("start"), F.max("at").alias("end")
    )
    cursors = join_skewed(weights, list_bounds, ["list"], "inner", spread_by="owner")
    cursors = materialize(cursors.withColumn("wanted", lit(count)))
    batches, depth = [], 2 * count
    while not batches or not cursors.isEmpty():
        unseen = materialize(
            join_skewed(
                _explode_next_positions(cursors, depth),
                ranked,
                ["at"],
                "inner",
                spread_by="owner",
            )
            .join(seen, ["owner", "item"], "left_anti")
            .select(
                "owner", "list", "item", (col("weight") * col("value")).alias("score")
            )
        )
        batches.append(unseen)
        cursors = materialize(
            cursors.join(
                unseen.groupBy("owner", "list").count(), ["owner", "list"], "left"
            )
            .withColumn("start", col("start") + depth)
            .withColumn("wanted", col("wanted") - zeroifnull("count"))
            .filter((col("wanted") > 0) & (col("start") <= col("end")))
            .drop("count")
        )
        depth *= _DEPTH_GROWTH_FACTOR

    candidates = reduce(DataFrame.union, batches)
    scores = candidates.groupBy("owner", "item").agg(F.max("score").alias("score"))
    top_items = top_rows(scores, ["owner"], [desc("score"), "item"], count)
    return top_items.select("owner", "position", "item", "score")


def _explode_next_positions(cursors: DataFrame, depth: int) -> DataFrame:
    start, end = col("start"), col("end")
    cursors = cursors.withColumn("end", least(end, start + (depth - 1)))
    if depth > _CHUNK_SIZE:
        chunks = cursors.withColumn(
            "start", explode(sequence(start, end, lit(_CHUNK_SIZE)))
        )
        chunks = chunks.repartition(
            get_shuffle_partitions(cursors.sparkSession), "owner", "start"
        )
        cursors = chunks.withColumn("end", least(end, start + (_CHUNK_SIZE - 1)))
    return cursors.select("owner", "weight", explode(sequence(start, end)).alias("at"))

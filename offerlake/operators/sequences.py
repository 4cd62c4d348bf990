"""Compute order-dependent columns without sending a whole table or hot key to a single task.

Rows are range-partitioned and each partition is processed independently. One summary row per
partition carries the result across partition boundaries. Spark picks those boundaries by sampling,
so the partitions are materialized before being reused.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from offerlake.operators.joins import HotKeys, join_null_safe
from offerlake.session import get_shuffle_partitions
from offerlake.workspace import materialize

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_INDEX_BITS = 33


def assign_ids(
    rows: DataFrame, order: Sequence[str], id_col: str, first: int = 1
) -> DataFrame:
    """Assign consecutive ids starting at ``first``. The sort ``order`` must not have ties.

    Like any global sort this scans ``rows`` twice, so materialize expensive inputs first.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    row_index = monotonically_increasing_id() % (1 << _ROW_INDEX_BITS)
    indexed = materialize(
        ordered.withColumns({"_slice": spark_partition_id(), id_col: row_index})
    )
    sizes = dict(indexed.groupBy("_slice").count().collect())
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = lit(list(accumulate(preceding_sizes, initial=first)))
    return indexed.withColumn(id_col, col(id_col) + offsets[col("_slice")]).drop(
        "_slice"
    )


def next_id(rows: DataFrame, id_col: str = "id") -> int:
    """Return the maximum id in ``rows`` plus one, or 1 if there are no ids."""
    max_id = rows.agg(F.max(id_col)).first()[0]
    return 1 if max_id is None else max_id + 1


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    latest: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add aggregates over the strictly preceding rows of each key, in ascending ``order``.

    Each entry of ``latest`` adds a column with the last non-null value of its expression, and each
    entry of ``totals`` adds a running sum. ``latest`` acts as a lag for a non-null expression, and
    as an as-of join over a union of two tables. Rows that tie in ``order`` cannot be split across
    tasks, so end it with an id as a tiebreaker. Pass known ``hot`` keys to skip skew detection.
    """
    latest = dict(latest or {})
    totals = dict(totals or {})
    aggregator = _PrecedingAggregator(tuple(latest), tuple(totals))
    hot = HotKeys.of(rows, keys) if hot is None else hot
    rows = rows.withColumns(latest | totals)
    if not hot:
        return aggregator.recall(rows, keys, order)
    non_skewed = aggregator.recall(rows.filter(~hot.holds()), keys, order)
    return non_skewed.unionByName(
        aggregator.recall_in_slices(rows.filter(hot.holds()), keys, order)
    )


@dataclass(frozen=True)
class _PrecedingAggregator:
    """Replaces each given column with its last non-null value or sum over the preceding rows."""

    latest: tuple[str, ...]
    totals: tuple[str, ...]

    def recall(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumns(
            {name: last(name, ignorenulls=True).over(preceding) for name in self.latest}
            | {
                name: coalesce(F.sum(name).over(preceding), lit(0))
                for name in self.totals
            }
        )

    def recall_in_slices(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        # An explicit count stops Spark from coalescing partitions whose rows compress very well.
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        ranges = rows.repartitionByRange(num_partitions, *keys, *order)
        partitioned = materialize(ranges.withColumn("_slice", spark_partition_id()))
        group_cols = [*keys, "_slice"]
        summaries = partitioned.groupBy(*group_cols).agg(
            *(
                max_by(name, when(col(name).isNotNull(), struct(*order))).alias(name)
                for name in self.latest
            ),
            *(F.sum(name).alias(name) for name in self.totals),
        )
        prefix_aggregates = self.recall(summaries, keys, ["_slice"]).select(
            *group_cols, struct(*self.latest, *self.totals).alias("_carried")
        )
        partials = self.recall(
            partitioned.repartitionById(num_partitions, "_slice"), group_cols, order
        )
        prefix = col("_carried")
        # Safe to broadcast: the summary count is at most the number of partitions plus hot keys.
        return (
            join_null_safe(partials, broadcast(prefix_aggregates), group_cols, "inner")
            .withColumns(
                {name: coalesce(name, prefix[name]) for name in self.latest}
                | {name: col(name) + prefix[name] for name in self.totals}
            )
            .drop("_slice", "_carried")
        )

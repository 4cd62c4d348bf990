"""Count the subscribers shared by each pair of audiences, without exploding pairs per subscriber.

The counts are the product of two subscriber-by-audience matrices. Audiences are indexed and split
into tiles, each subscriber has one compact row per tile, and each task sums the block products of
its rows. A shared line that belongs to every audience produces one row per block, not per pair.

Audiences are indexed by descending size, so most of a subscriber's audiences fall in a few tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    count,
    desc,
    explode,
    floor,
    get,
    map_zip_with,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from offerlake.operators.joins import HotKeys, broadcast_if_small, join_skewed
from offerlake.operators.sequences import assign_ids
from offerlake.session import HOT_KEY_ROWS, get_setting, get_shuffle_partitions

TILE_WIDTH = 1024


@dataclass(frozen=True)
class Audiences:
    """Named sets of subscribers, stored as a tiled membership matrix for ``overlaps``."""

    sizes: DataFrame
    tiles: DataFrame
    tile_width: int

    @classmethod
    def of(
        cls,
        members: DataFrame,
        name_col: str,
        min_size: int = 1,
        tile_width: int = TILE_WIDTH,
    ) -> "Audiences":
        """Build from distinct (``msisdn``, ``name_col``) pairs. Scans ``members`` several times."""
        members = members.withColumnRenamed(name_col, "name")
        sizes = members.groupBy("name").agg(count("*").alias("size"))
        sizes = sizes.filter(F.col("size") >= min_size).withColumn(
            "rarity", -F.col("size")
        )
        sizes = assign_ids(sizes, ["rarity", "name"], "number", first=0).drop("rarity")
        audience_index = F.col("number")
        tiles = (
            join_skewed(
                members,
                broadcast_if_small(sizes),
                ["name"],
                "inner",
                spread_by="msisdn",
            )
            .groupBy("msisdn", floor(audience_index / tile_width).alias("tile"))
            .agg(
                collect_list((audience_index % tile_width).cast("short")).alias(
                    "places"
                )
            )
        )
        return cls(sizes, tiles, tile_width)

    def overlaps(
        self, other: "Audiences | None" = None, least_shared: int = 1
    ) -> DataFrame:
        """Return ``name_a``, ``size_a``, ``name_b``, ``size_b`` and ``shared`` for each overlap.

        Audience A comes from this instance and audience B from ``other``. Without ``other``, both
        come from this instance, and each pair appears once with the smaller name first.
        """
        right = other or self
        if right.tile_width != self.tile_width:
            raise ValueError("Audiences must have the same tile width to be compared.")

        def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
            names = (name for name in df.columns if name != "msisdn")
            return df.withColumnsRenamed({name: name + suffix for name in names})

        hot_keys = self._in_many_blocks(right)
        blocks = hot_keys.join(
            add_suffix(self.tiles, "_a"),
            add_suffix(right.tiles, "_b"),
            "inner",
            "tile_a",
        )
        if other is None:
            blocks = blocks.filter(F.col("tile_a") <= F.col("tile_b"))
        pairs = _sum_partial_counts(
            _compute_block_products(blocks, self.tile_width), self.tile_width
        )
        if other is None:
            pairs = pairs.filter(F.col("number_a") < F.col("number_b"))
        # The pairs are partitioned by `number_b`, so the first join does not shuffle them.
        named_pairs = (
            pairs.filter(F.col("shared") >= least_shared)
            .join(add_suffix(right.sizes, "_b"), "number_b")
            .join(add_suffix(self.sizes, "_a"), "number_a")
            .select("shared", "name_a", "size_a", "name_b", "size_b")
        )
        return _canonicalize_pairs(named_pairs) if other is None else named_pairs

    def _in_many_blocks(self, other: "Audiences") -> HotKeys:
        """Find subscribers whose fan-out in the tile join could overload a task."""
        spark = self.tiles.sparkSession
        num_tiles_a, num_tiles_b = (
            side.sizes.count() // self.tile_width + 1 for side in (self, other)
        )
        min_tiles = get_setting(spark, HOT_KEY_ROWS) / num_tiles_b
        if num_tiles_a < min_tiles:
            return HotKeys.none(self.tiles, ["msisdn"])
        tile_counts = self.tiles.groupBy(xxhash64("msisdn")).count()
        top_counts = tile_counts.filter(F.col("count") >= min_tiles).orderBy(
            desc("count")
        )
        hashes = tuple(
            key for key, _ in top_counts.take(2 * get_shuffle_partitions(spark))
        )
        return HotKeys({"msisdn": self.tiles.schema["msisdn"].dataType}, hashes)


def _compute_block_products(blocks: DataFrame, width: int) -> DataFrame:
    """Compute each task's partial counts, with one ``width`` x ``width`` block in memory at a time.

    Each output row is one column of a block: the nonzero ``counts`` for ``number_b``, keyed by
    position within ``tile_a``.

    The helpers are nested so that they are serialized with the task, and executors do not need
    this package installed.
    """

    def split_by_block(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            tiles = np.column_stack([batch["tile_a"], batch["tile_b"]])
            boundaries = np.flatnonzero(np.diff(tiles, axis=0).any(axis=1)) + 1
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                yield tuple(tiles[start]), batch[start:stop]

    def to_coo_indices(positions: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.repeat(np.arange(len(positions)), positions.value_lengths())
        return rows, positions.flatten().to_numpy()

    def add_product(counts: np.ndarray, chunk: pa.RecordBatch) -> None:
        rows, cols = to_coo_indices(chunk["places_b"])
        matrix_b = np.zeros((len(chunk), cols.max() + 1), np.uint8)
        matrix_b[rows, cols] = 1
        rows, cols = to_coo_indices(chunk["places_a"])
        order = np.argsort(cols, kind="stable")
        unique_cols, starts = np.unique(cols[order], return_index=True)
        for col, member_rows in zip(unique_cols, np.split(rows[order], starts[1:])):
            counts[col, : matrix_b.shape[1]] += matrix_b[member_rows].sum(
                axis=0, dtype=np.int32
            )

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (tile_a, tile_b), block in groupby(
            split_by_block(batches), key=lambda item: item[0]
        ):
            counts = np.zeros((width, width), np.int64)
            for _, chunk in block:
                add_product(counts, chunk)
            b, a = np.nonzero(counts.T)
            positions_b, starts = np.unique(b, return_index=True)
            offsets = np.append(starts, len(b)).astype(np.int32)
            sparse_counts = pa.MapArray.from_arrays(
                offsets, a.astype(np.int16), counts[a, b]
            )
            columns = [
                positions_b + tile_b * width,
                np.full(len(positions_b), tile_a),
                sparse_counts,
            ]
            yield pa.record_batch(columns, names=["number_b", "tile_a", "counts"])

    # Rebalancing keeps a small block in one task and splits a large block across many.
    return (
        blocks.select("tile_a", "places_a", "tile_b", "places_b")
        .hint("rebalance", "tile_a", "tile_b")
        .sortWithinPartitions("tile_a", "tile_b")
        .mapInArrow(
            multiply, "number_b bigint, tile_a bigint, counts map<smallint, bigint>"
        )
    )


def _sum_partial_counts(partial_counts: DataFrame, width: int) -> DataFrame:
    """Sum the per-task partial counts into rows of ``number_a``, ``number_b`` and ``shared``."""

    def merge_counts(acc: Column, counts: Column) -> Column:
        return map_zip_with(acc, counts, lambda _, a, b: zeroifnull(a) + zeroifnull(b))

    total = aggregate(
        F.slice("shares", 2, size("shares")), get("shares", 0), merge_counts
    )
    number_a = F.col("tile_a") * width + F.col("place")
    # An explicit count stops Spark from coalescing partitions that are only small until exploded.
    return (
        partial_counts.repartition(
            get_shuffle_partitions(partial_counts.sparkSession), "number_b"
        )
        .groupBy("number_b", "tile_a")
        .agg(collect_list("counts").alias("shares"))
        .select("number_b", "tile_a", explode(total).alias("place", "shared"))
        .select(number_a.alias("number_a"), "number_b", "shared")
    )


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    is_ordered = F.col("name_a") < F.col("name_b")
    swaps = {
        "name_a": "name_b",
        "size_a": "size_b",
        "name_b": "name_a",
        "size_b": "size_a",
    }
    return pairs.withColumns(
        {
            col: when(is_ordered, F.col(col)).otherwise(F.col(other))
            for col, other in swaps.items()
        }
    )

"""Pack documents into training sequences of several allowed lengths using best-fit bin packing.

A document is split only if it exceeds the maximum sequence length. Pieces are hash-partitioned into
groups of bounded size, each a representative sample of all lengths, and each group is packed
independently.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from offerlake.llm.corpus import select_id_and_text, materialize, deduplicate_by_doc_id
from offerlake.llm.texts import iter_document_chunks, to_utf8_bytes
from offerlake.llm.tokenizing import ENCODING_CHUNK_BYTES, Vocabulary

# Training cost per sequence length, in token equivalents: a fixed overhead, a linear term for the
# tokens, and a quadratic term for attention.
SEQUENCE_COSTS = MappingProxyType(
    {
        length: 64 + length + length**2 / 65_536
        for length in (512, 1024, 2048, 4096, 8192)
    }
)

_PLAN_SCHEMA = """doc_id bigint, start bigint, n_tokens bigint,
    sequence_id bigint, capacity bigint, offset bigint"""
_ID_BYTES = 4
_MIN_DOCS_PER_TASK = 25_000


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Return (bin ID, bin capacity, offset) for each of ``sizes``, which must be sorted descending.

    Each item goes in the bin where it leaves the least free space. If none fits, a new bin is opened
    with the lowest cost per usable token. Finally, every bin is resized to the cheapest capacity
    that holds its contents.
    """
    bin_loads: list[int] = []
    open_bins: list[tuple[int, int]] = []
    placements = []
    remaining_tokens = sum(sizes)

    def cost_per_token(capacity: int) -> float:
        usable_tokens = (
            min(capacity, remaining_tokens) if capacity - size >= sizes[-1] else size
        )
        return costs[capacity] / usable_tokens

    for size in sizes:
        if (best_fit_index := bisect_left(open_bins, (size, 0))) < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = min(
                (capacity for capacity in costs if capacity >= size), key=cost_per_token
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        placements.append((bin_id, bin_loads[bin_id]))
        bin_loads[bin_id] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    capacities_by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    capacities = [
        next(capacity for capacity in capacities_by_cost if capacity >= load)
        for load in bin_loads
    ]
    return [(bin_id, capacities[bin_id], offset) for bin_id, offset in placements]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_tokens``, counting its full text plus one end token."""

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for rows, _ in iter_document_chunks(batches, ENCODING_CHUNK_BYTES):
            encoder = encoder or vocabulary.encoder()
            _, offsets = encoder.encode(to_utf8_bytes(rows["text"]))
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "n_tokens": np.diff(offsets) + 1}
            )

    # Each task has to encode the common words from scratch, so coalesce very small partitions.
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(docs.count() / _MIN_DOCS_PER_TASK))
    return (
        select_id_and_text(docs)
        .coalesce(num_partitions)
        .mapInArrow(count_batch_tokens, "doc_id bigint, n_tokens bigint")
    )


def pack_lengths(
    lengths: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    *,
    pieces_per_group: int = 20_000,
) -> DataFrame:
    """Build a packing plan from a DataFrame of distinct ``doc_id`` values and their ``n_tokens``.

    The keys of ``costs`` are the allowed sequence lengths. Each plan row places ``n_tokens`` of a
    ``doc_id``, beginning at token ``start``, at an ``offset`` in a ``sequence_id`` with the given
    ``capacity``. Every token is placed exactly once, and null or zero lengths are skipped. Ties are
    broken by lowest ID.
    """
    costs, max_length = dict(costs), max(costs)
    doc_length = col("n_tokens").cast("long")
    starts = explode(sequence(lit(0), doc_length - 1, lit(max_length)))
    pieces = materialize(
        lengths.select(col("doc_id").cast("long"), "n_tokens")
        .filter(doc_length > 0)
        .select("doc_id", starts.alias("start"), "n_tokens")
        .withColumn("n_tokens", least(doc_length - col("start"), lit(max_length)))
    )
    num_groups = max(1, math.ceil(pieces.count() / pieces_per_group))

    def pack_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        plan = group.drop_columns("group").sort_by(sort_keys)
        bin_ids, capacities, offsets = np.array(
            pack_best_fit(plan["n_tokens"].to_pylist(), costs)
        ).T
        return (
            plan.append_column("sequence_id", [bin_ids * num_groups + key[0].as_py()])
            .append_column("capacity", [capacities])
            .append_column("offset", [offsets])
        )

    assigned_pieces = pieces.withColumn(
        "group", pmod(xxhash64("doc_id", "start"), lit(num_groups))
    )
    return assigned_pieces.groupBy("group").applyInArrow(pack_group, _PLAN_SCHEMA)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, costs: Mapping[int, float] = SEQUENCE_COSTS
) -> DataFrame:
    """Count each document's tokens, including its end token, and pack them with ``pack_lengths``.

    A null or empty text has only the end token. Input rows are deduplicated with
    ``deduplicate_by_doc_id`` and other columns are ignored. Empty input returns an empty plan.
    """
    return pack_lengths(
        count_tokens(deduplicate_by_doc_id(select_id_and_text(docs)), vocabulary), costs
    )


def fill_sequences(plan: DataFrame, tokens: DataFrame) -> DataFrame:
    """Apply a packing plan to the ``doc_id`` and ``ids`` returned by ``TokenStore.read``.

    Return one row per ``sequence_id`` with its ``capacity``, the start ``offsets`` of its pieces,
    and its zero-padded token ``ids``.
    """
    start_byte = col("start") * _ID_BYTES + 1
    num_bytes = col("n_tokens") * _ID_BYTES
    piece = struct("offset", substring("ids", start_byte, num_bytes).alias("ids"))
    sequences = (
        plan.join(tokens.select("doc_id", "ids"), "doc_id")
        .groupBy("sequence_id", "capacity")
        .agg(sort_array(collect_list(piece)).alias("pieces"))
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "capacity",
        col("pieces.offset").alias("offsets"),
        rpad(token_ids, (col("capacity") * _ID_BYTES).cast("int"), lit(b"\0")).alias(
            "ids"
        ),
    )

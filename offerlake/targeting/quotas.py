"""Voucher allocation in arrival order, subject to a per-store quota.

An event's ``turn`` is its position in arrival order. Sequential allocation is fully determined by
the cutoff turn of each store that exhausts its quota: an event goes to its first matching store
whose cutoff has not passed. The cutoffs are found by deferred acceptance. All events are matched in
parallel, each oversubscribed store is cut off at the event that fills its quota, and the rejected
events are matched again. Cutoffs only move earlier, and each iteration finalizes at least the
earliest unresolved one, so there are no more iterations than exhausted stores.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, floor, lit, row_number

from offerlake.operators.sequences import assign_ids
from offerlake.targeting.rules import RULE_INPUT_COLUMNS, Rulebook, SlotFilter
from offerlake.workspace import materialize_as_table


def allocate_with_quotas(events: DataFrame, rules: Rulebook, quota: int) -> DataFrame:
    """Return ``event_id``, ``slot`` and ``type_ad`` for each eligible event allocated a voucher."""
    rules = rules.frozen()
    pending = events.select(*RULE_INPUT_COLUMNS, "received_at").filter(lit(quota > 0))
    queue = assign_ids(pending, ["received_at", "event_id"], "turn").drop("received_at")
    block_size = math.isqrt(queue.count()) + 1

    def assign_stores(df: DataFrame, among: SlotFilter | None = None) -> DataFrame:
        matched = rules.decide(df.select(*queue.columns), among).dropna(subset="slot")
        return materialize_as_table(matched.select(*queue.columns, "slot", "type_ad"))

    cutoffs: dict[int, int] = {}
    allocations = proposals = assign_stores(queue)
    while new_cutoffs := _find_quota_cutoffs(allocations, quota, block_size):
        cutoffs |= new_cutoffs
        in_quota = _build_quota_filter(cutoffs)
        proposals = proposals.union(
            assign_stores(allocations.filter(~in_quota(col("slot"))), in_quota)
        )
        allocations = proposals.filter(in_quota(col("slot")))
    return allocations.select("event_id", "slot", "type_ad")


def _build_quota_filter(cutoffs: dict[int, int]) -> SlotFilter:
    entries = ", ".join(f"{slot}L, {turn}L" for slot, turn in cutoffs.items())
    cutoff_map = expr(f"map({entries})")
    turn = col("turn")
    return lambda slot: turn <= coalesce(cutoff_map[slot], turn)


def _find_quota_cutoffs(
    allocations: DataFrame, quota: int, block_size: int
) -> dict[int, int]:
    """Map each oversubscribed store's slot to the turn of the event that fills its quota.

    Cumulative counts per block of turns locate the cutoff, so only its block has to be sorted.
    """
    bucketed = allocations.select(
        "slot", "turn", floor(col("turn") / block_size).alias("block")
    )
    store_window = Window.partitionBy("slot")
    prior_count = F.sum("count").over(store_window.orderBy("block")) - col("count")
    cutoff_blocks = (
        bucketed.groupBy("slot", "block")
        .count()
        .withColumns(
            {"left": quota - prior_count, "demand": F.sum("count").over(store_window)}
        )
        .filter((col("demand") > quota) & col("left").between(1, col("count")))
        .select("slot", "block", "left")
    )
    # One row per oversubscribed store, so at most the number of events divided by the quota.
    cutoff_rows = (
        bucketed.join(broadcast(cutoff_blocks), ["slot", "block"])
        .withColumn("place", row_number().over(store_window.orderBy("turn")))
        .filter(col("place") == col("left"))
    )
    return dict(cutoff_rows.select("slot", "turn").collect())

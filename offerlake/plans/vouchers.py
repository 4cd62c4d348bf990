"""Batch voucher targeting jobs."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from offerlake.operators.joins import HotKeys, broadcast_if_small
from offerlake.operators.spatial import Coverage, store_distance_km, store_positions
from offerlake.plans.rankings import TOP_RANKS, compute_access_counts, rank_domains
from offerlake.sources.lake import copy_tables, read_table, replace_table, table_path
from offerlake.sources.voucher_log import VoucherLog
from offerlake.targeting.campaigns import get_store_domain_pairs
from offerlake.targeting.eligibility import split_by_position, with_profile
from offerlake.targeting.inputs import read_eligible_events, read_events, read_rulebook
from offerlake.targeting.quotas import allocate_with_quotas
from offerlake.targeting.rules import (
    LOCATION,
    SERVICE_DISTANCE_DIVISOR,
    KILOMETRE_DIVISOR,
    to_voucher_records,
    within_age_band,
)
from offerlake.workspace import resolve_output_folder


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add age and gender to browsing events, dropping unknown subscribers and those with no age."""
    events = read_table(spark, data_dir, "dpi_events")
    return with_profile(events, read_table(spark, data_dir, "crm_data")).select(
        "event_id",
        "msisdn",
        "latitude",
        "longitude",
        "domain",
        "new_category",
        "age",
        "gender",
    )


def match_by_location(
    spark: SparkSession,
    data_dir: str,
    *,
    distance_divisor: float = SERVICE_DISTANCE_DIVISOR,
) -> DataFrame:
    """Return event-store pairs that match the location rule, with their scaled distance."""
    campaigns = read_table(spark, data_dir, "ads_config")
    stores = store_positions(campaigns, "target_radius", "min_age", "max_age")
    coverage = Coverage.of(stores, col("target_radius") * distance_divisor)
    matches = coverage.join(read_eligible_events(spark, data_dir), within_age_band())
    distance = col("distance_km") / distance_divisor
    return matches.select("event_id", "store_id", "age", distance.alias("distance"))


def match_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join events to the stores that target the visited domain, ignoring age bands."""
    targets = broadcast_if_small(
        get_store_domain_pairs(read_table(spark, data_dir, "store_target_domains"))
    )
    matches = read_eligible_events(spark, data_dir).join(targets, "domain")
    return matches.select("event_id", "store_id", "domain", "age")


def match_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join events to stores on category (null-safe) and age band."""
    campaigns = read_table(spark, data_dir, "ads_config")
    targets = campaigns.select("store_id", "target_category", "min_age", "max_age")
    condition = (
        col("new_category").eqNullSafe(col("target_category")) & within_age_band()
    )
    matches = read_eligible_events(spark, data_dir).join(
        broadcast_if_small(targets), condition
    )
    return matches.select("event_id", "store_id", "new_category", "age")


def assign_vouchers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    distance_divisor: float = SERVICE_DISTANCE_DIVISOR,
) -> DataFrame:
    """Assign at most one voucher per event, from the first store with a matching rule.

    Otherwise eligible events with invalid coordinates are written to ``rejected_events``.
    """
    profiles = read_table(spark, data_dir, "crm_data")
    hot_keys = HotKeys.of(read_table(spark, data_dir, "dpi_events"), ["msisdn"])
    valid, invalid = split_by_position(read_events(spark, data_dir))
    eligible, rejected = (
        with_profile(events, profiles, hot_keys) for events in (valid, invalid)
    )
    replace_table(
        rejected,
        table_path(resolve_output_folder(spark, output_dir), "rejected_events"),
    )
    return to_voucher_records(
        read_rulebook(spark, data_dir, distance_divisor).award(eligible)
    )


def assign_vouchers_true_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign vouchers using radii in kilometres, including the distance for location matches."""
    rules = read_rulebook(spark, data_dir, KILOMETRE_DIVISOR)
    distance = when(col("type_ad") == LOCATION, store_distance_km())
    return rules.award(read_eligible_events(spark, data_dir)).select(
        "event_id", "msisdn", "store_id", "type_ad", distance.alias("distance_km")
    )


def assign_vouchers_shadowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign vouchers, replacing each store with the last one sharing its radius and category."""
    rules = read_rulebook(spark, data_dir, shadowed=True)
    return rules.award(read_eligible_events(spark, data_dir)).select(
        "event_id", col("slot").alias("slot_store_id"), "store_id", "type_ad"
    )


def assign_vouchers_with_quotas(
    spark: SparkSession, data_dir: str, *, events_per_voucher: int = 25
) -> DataFrame:
    """Assign vouchers, falling back to the next matching store when a quota is exhausted.

    Each store may issue one voucher per ``events_per_voucher`` rows in ``dpi_events``.
    """
    quota = math.ceil(
        read_table(spark, data_dir, "dpi_events").count() / events_per_voucher
    )
    events = read_eligible_events(spark, data_dir)
    allocations = allocate_with_quotas(events, read_rulebook(spark, data_dir), quota)
    return allocations.withColumnRenamed("slot", "store_id")


def append_voucher_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign vouchers and append them to the log with consecutive ids in arrival order.

    If ``output_dir`` has no log yet, it is seeded with a copy of the one in ``data_dir``.
    """
    folder = resolve_output_folder(spark, output_dir)
    log = VoucherLog(spark, folder)
    copy_tables(spark, data_dir, folder, "log_voucher")
    vouchers = _build_vouchers(spark, data_dir).withColumnRenamed("id", "event_id")
    appended = log.append(vouchers, ["created_at", "event_id"])
    return appended.select(
        "id", "event_id", "msisdn", "store_id", "type_ad", "created_at"
    )


def events_to_top_domains(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    ranks: int = TOP_RANKS,
) -> DataFrame:
    """Build a voucher log from events and rank each category's top domains by voucher count."""
    folder = resolve_output_folder(spark, output_dir)
    log = replace_table(
        _build_vouchers(spark, data_dir), table_path(folder, "vouchers")
    )
    ranking = rank_domains(compute_access_counts(log), ranks)
    return replace_table(ranking, table_path(folder, "voucher_ranking"))


def _build_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_eligible_events(spark, data_dir)
    return to_voucher_records(read_rulebook(spark, data_dir).award(events))

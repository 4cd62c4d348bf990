"""Readers for the targeting input tables."""

from pyspark.sql import DataFrame, SparkSession

from offerlake.operators.costly import repartition_small_scan
from offerlake.sources.lake import read_table
from offerlake.sources.tables import open_tables
from offerlake.targeting.campaigns import project_campaigns, deduplicate_campaigns
from offerlake.targeting.eligibility import get_eligible_events
from offerlake.targeting.rules import SERVICE_DISTANCE_DIVISOR, Rulebook


def read_rulebook(
    spark: SparkSession,
    data_dir: str,
    distance_divisor: float = SERVICE_DISTANCE_DIVISOR,
    *,
    shadowed: bool = False,
) -> Rulebook:
    """Load the rules from ``ads_config`` and ``store_target_domains`` in a folder or at a JDBC URL."""
    tables = open_tables(spark, data_dir)
    stores = project_campaigns(tables.read("ads_config"))
    targets = tables.read("store_target_domains")
    return Rulebook.of(
        deduplicate_campaigns(stores) if shadowed else stores, targets, distance_divisor
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``dpi_events`` with enough partitions for rule matching to use all cores."""
    return repartition_small_scan(read_table(spark, data_dir, "dpi_events"), "event_id")


def read_eligible_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``dpi_events`` rows that have a known age in ``crm_data`` and a valid position."""
    return get_eligible_events(
        read_events(spark, data_dir), read_table(spark, data_dir, "crm_data")
    )

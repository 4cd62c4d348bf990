"""Campaign preparation for targeting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from offerlake.functions.text import is_non_empty
from offerlake.operators.spatial import store_positions

RULE_COLUMNS = ("target_radius", "min_age", "max_age", "target_category")
CAMPAIGN_DEDUP_KEY = ("target_radius", "target_category")


def project_campaigns(campaigns: DataFrame) -> DataFrame:
    """Select the columns used by the rules and add ``slot``, the store evaluation order."""
    stores = store_positions(campaigns, "store_name", *RULE_COLUMNS)
    return stores.withColumn("slot", col("store_id"))


def deduplicate_campaigns(stores: DataFrame) -> DataFrame:
    """Keep the store with the highest ID per radius and category, with the group's lowest slot.

    This reproduces a service whose campaign cache is keyed only by radius and category.
    """
    value_columns = [
        name for name in stores.columns if name not in (*CAMPAIGN_DEDUP_KEY, "slot")
    ]
    deduplicated = stores.groupBy(*CAMPAIGN_DEDUP_KEY).agg(
        F.min("slot").alias("slot"),
        max_by(struct(*value_columns), "store_id").alias("stand_in"),
    )
    return deduplicated.select(*CAMPAIGN_DEDUP_KEY, "slot", "stand_in.*")


def get_store_domain_pairs(store_domains: DataFrame) -> DataFrame:
    """Return distinct (store, target domain) pairs, excluding null store IDs and blank domains."""
    is_valid = col("store_id").isNotNull() & is_non_empty("domain")
    return store_domains.filter(is_valid).select("store_id", "domain").distinct()

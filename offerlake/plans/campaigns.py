"""Campaign setup jobs and configuration reports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    size,
    sort_array,
    when,
    zeroifnull,
)

from offerlake.functions.text import is_non_empty, join_domain_list, split_domain_list
from offerlake.operators.joins import broadcast_if_small, join_null_safe
from offerlake.operators.sampling import sample_from_pools, sample_distinct_indices
from offerlake.operators.sequences import assign_ids, next_id
from offerlake.plans.traffic import aggregate_domain_traffic
from offerlake.sources.lake import (
    append_rows,
    copy_tables,
    read_table,
    replace_table,
    table_path,
)
from offerlake.targeting.campaigns import (
    RULE_COLUMNS,
    CAMPAIGN_DEDUP_KEY,
    get_store_domain_pairs,
)
from offerlake.workspace import materialize, resolve_output_folder

logger = logging.getLogger(__name__)


def assign_campaign_domains(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    domains: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Set each campaign's ``target_domains`` to random catalog domains from its category."""
    campaigns = read_table(spark, data_dir, "ads_config")
    catalog = (
        read_table(spark, data_dir, "domain_rows")
        .filter(is_non_empty("domain") & is_non_empty("category"))
        .withColumnRenamed("category", "target_category")
    )
    samples = sample_from_pools(
        campaigns,
        catalog,
        taker="store_id",
        pool="target_category",
        item="domain",
        count=domains,
        seed=seed,
    )
    assigned = campaigns.join(samples.drop("target_category"), "store_id")
    assigned = materialize(
        assigned.withColumn("target_domains", join_domain_list("chosen"))
    )
    path = table_path(resolve_output_folder(spark, output_dir), "ads_config")
    replace_table(assigned.select(*campaigns.columns), path)
    return assigned.select(
        "store_id",
        "target_category",
        "candidate_count",
        size("chosen").alias("chosen_count"),
        "chosen",
        "target_domains",
    )


def assign_store_target_domains(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stores: int = 5,
    domains: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Append random catalog domains to the targeting table for the stores with the lowest ids.

    The table in ``output_dir`` starts as a copy of ``store_target_domains``. Nothing is appended if
    the catalog has fewer distinct domains than the sample size. Returns the appended rows.
    """
    folder = resolve_output_folder(spark, output_dir)
    copy_tables(spark, data_dir, folder, "store_target_domains")
    existing = read_table(spark, folder, "store_target_domains")
    catalog = read_table(spark, data_dir, "domain_rows").filter(is_non_empty("domain"))
    candidates = assign_ids(
        catalog.select("domain").distinct(), ["domain"], "number", first=0
    )
    candidate_count = candidates.count()
    if candidate_count < domains:
        logger.warning(
            "Nothing appended: the catalog has %d of %d domains.",
            candidate_count,
            domains,
        )
        return existing.limit(0)

    first_stores = (
        read_table(spark, data_dir, "ads_config").orderBy("store_id").limit(stores)
    )
    sample_index = explode(
        sample_distinct_indices("store_id", lit(candidate_count), domains, seed)
    )
    pairs = first_stores.select("store_id", sample_index.alias("number")).join(
        candidates, "number"
    )
    new_rows = assign_ids(
        pairs, ["store_id", "domain"], "id", next_id(existing)
    ).select(*existing.columns)
    append_rows(new_rows, table_path(folder, "store_target_domains"))
    return new_rows


def campaign_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's evaluation order, rules, target domains and canonical store id.

    The canonical id, ``stand_in_store_id``, is the highest one with the same deduplication key.
    """
    campaigns = read_table(spark, data_dir, "ads_config")
    canonical_ids = campaigns.groupBy(*CAMPAIGN_DEDUP_KEY).agg(
        F.max("store_id").alias("stand_in_store_id")
    )
    store_domains = (
        get_store_domain_pairs(read_table(spark, data_dir, "store_target_domains"))
        .groupBy("store_id")
        .agg(sort_array(collect_list("domain")).alias("domains"))
    )
    ranked = assign_ids(campaigns, ["store_id"], "position").join(
        store_domains, "store_id", "left"
    )
    return join_null_safe(ranked, canonical_ids, CAMPAIGN_DEDUP_KEY, "inner").select(
        "store_id",
        col("position").cast("int"),
        "store_name",
        "latitude",
        "longitude",
        *RULE_COLUMNS,
        coalesce("domains", array()).alias("domains"),
        "stand_in_store_id",
    )


def campaign_candidate_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog domains in each campaign's category, with visit and visitor counts."""
    catalog = read_table(spark, data_dir, "domain_data").filter(
        is_non_empty("category")
    )
    events = read_table(spark, data_dir, "dpi_events")
    catalog_events = events.join(
        broadcast_if_small(catalog.select("domain")), "domain", "left_semi"
    )
    candidates = catalog.join(
        aggregate_domain_traffic(catalog_events), "domain", "left"
    )
    return (
        read_table(spark, data_dir, "ads_config")
        .join(candidates, col("target_category") == col("category"), "left")
        .select("store_id", "domain", "target_category", "visits", "visitors")
        .fillna({"visits": 0, "visitors": 0})
    )


def target_list_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each campaign's configured domain list with the list that targeting uses."""
    campaigns = read_table(spark, data_dir, "ads_config")
    configured = campaigns.select(
        "store_id",
        explode(split_domain_list("target_domains")).alias("domain"),
        lit(True).alias("configured"),
    )
    used = get_store_domain_pairs(read_table(spark, data_dir, "store_target_domains"))
    used = used.join(campaigns, "store_id", "left_semi").withColumn("used", lit(True))
    status = (
        when(col("configured") & col("used"), "both")
        .when(col("configured"), "configured_only")
        .otherwise("used_only")
    )
    pairs = configured.join(used, ["store_id", "domain"], "full")
    pairs = materialize(pairs.select("store_id", "domain", status.alias("status")))
    visit_counts = (
        read_table(spark, data_dir, "dpi_events")
        .join(broadcast_if_small(pairs.select("domain")), "domain", "left_semi")
        .groupBy("domain")
        .count()
    )
    return pairs.join(visit_counts, "domain", "left").select(
        *pairs.columns, zeroifnull("count").alias("visits")
    )

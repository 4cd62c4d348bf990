"""Ingestion of campaign deliveries into the targeting tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    count,
    isnotnull,
    isnull,
    sort_array,
    when,
)

from offerlake.functions.text import blank_to_null
from offerlake.operators.joins import broadcast_if_small
from offerlake.operators.sequences import assign_ids, next_id
from offerlake.sources.lake import replace_table, table_path
from offerlake.sources.tables import Tables, open_tables
from offerlake.workspace import materialize

CAMPAIGNS = "ads_config"
PAIRS = "store_target_domains"


def load_campaign_delivery(
    spark: SparkSession, delivery: str, data_dir: str, *, dimensions: str | None = None
) -> DataFrame:
    """Append the campaigns in ``delivery`` and their target domains, assigning new store ids.

    ``delivery`` is a directory or JDBC URL with both tables. Its ``store_id`` is used only to order
    the campaigns and as the join key for the store-domain pairs. Rows are written to ``dimensions``
    (a directory or JDBC URL), which defaults to ``data_dir``. Pairs without a matching campaign are
    quarantined in ``data_dir``. Returns all stored campaigns after the load, with their target
    domains and, for the new ones, their ``delivered_id``.
    """
    source = open_tables(spark, delivery)
    target = open_tables(spark, dimensions or data_dir)
    target.ensure(CAMPAIGNS, PAIRS)
    campaigns = source.read(CAMPAIGNS).withColumnRenamed("store_id", "delivered_id")
    first_id = next_id(target.read(CAMPAIGNS), "store_id")
    campaigns = assign_ids(campaigns, ["delivered_id"], "store_id", first_id)
    id_mapping = campaigns.select("store_id", "delivered_id")

    pairs = source.read(PAIRS).toDF("delivered_pair_id", "delivered_id", "domain")
    pairs = materialize(
        pairs.join(broadcast_if_small(id_mapping), "delivered_id", "left")
    )
    reason = when(isnull("delivered_id"), "missing_store_id").otherwise("unknown_store")
    rejected = (
        pairs.filter(isnull("store_id")).drop("store_id").withColumn("reason", reason)
    )
    replace_table(rejected, table_path(data_dir, f"{PAIRS}_rejected"))
    matched = pairs.filter(isnotnull("store_id"))
    matched = assign_ids(
        matched, ["delivered_pair_id"], "id", next_id(target.read(PAIRS))
    )
    # Write campaigns first, or a failure would leave orphaned pairs whose store ids get reused.
    target.append(campaigns, CAMPAIGNS)
    target.append(matched, PAIRS)
    return _build_campaign_overview(target, id_mapping)


def _build_campaign_overview(tables: Tables, id_mapping: DataFrame) -> DataFrame:
    domains = sort_array(collect_set(blank_to_null("domain"))).alias("domains")
    store_domains = (
        tables.read(PAIRS)
        .groupBy("store_id")
        .agg(count("*").alias("pair_rows"), domains)
    )
    return (
        id_mapping.join(tables.read(CAMPAIGNS), "store_id", "right")
        .join(store_domains, "store_id", "left")
        .fillna(0, ["pair_rows"])
        .withColumn("domains", coalesce("domains", array()))
    )

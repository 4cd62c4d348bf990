"""End-to-end pipeline from source files to the gold table."""

from pyspark.sql import DataFrame, SparkSession

from offerlake.operators.joins import broadcast_if_small
from offerlake.plans.campaign_intake import CAMPAIGNS, load_campaign_delivery
from offerlake.plans.dimensions import load_dimension_files
from offerlake.plans.events import message_lineage_columns, publish_lines
from offerlake.plans.gold import GoldTable
from offerlake.schemas import TABLES
from offerlake.sources.csv_files import read_csv_lines
from offerlake.sources.lake import read_parquet, table_path
from offerlake.sources.tables import open_tables
from offerlake.sources.topics import open_topic
from offerlake.sources.voucher_log import VoucherLog
from offerlake.streaming.voucher_service import serve_vouchers


def run_files_to_gold(
    spark: SparkSession,
    crm_csv: str,
    catalog_csv: str,
    campaigns: str,
    event_csv: str,
    output_dir: str,
    *,
    dimensions: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Bootstrap a lake: load profiles and campaigns, publish events, issue vouchers, rank domains.

    ``campaigns`` is any input accepted by ``load_campaign_delivery``. ``event_csv`` points to probe
    CSV files or a ``.parquet`` table of their lines. Profiles, campaigns and target domains are
    stored in ``dimensions`` (a JDBC URL or folder) if set, otherwise with the other tables in
    ``output_dir``. Reruns skip the campaign load if campaigns exist and never republish a line.

    Returns every voucher joined to its event's ``line_id`` and its domain's gold row.
    """
    load_dimension_files(spark, crm_csv, catalog_csv, output_dir, dimensions=dimensions)
    if open_tables(spark, dimensions or output_dir).read(CAMPAIGNS).isEmpty():
        load_campaign_delivery(spark, campaigns, output_dir, dimensions=dimensions)

    if event_csv.rstrip("/").endswith(".parquet"):
        lines = read_parquet(spark, event_csv, TABLES["dpi_csv_lines"])
    else:
        lines = read_csv_lines(spark, event_csv)
    topic = topic or table_path(output_dir, "dpi_messages")
    publish_lines(lines, open_topic(topic), output_dir, once=True)
    service_dir = f"{output_dir}/service"
    serve_vouchers(
        spark, topic, output_dir, service_dir, dimensions=dimensions, log_dir=output_dir
    )

    log = VoucherLog(spark, output_dir)
    gold = GoldTable(spark, output_dir)
    gold.refresh(log.path, run_no=1)
    ranks = gold.read_snapshot().withColumnRenamed("new_category", "gold_category")
    lineage = (
        open_topic(topic).read(spark).select("message_id", *message_lineage_columns())
    )
    voucher_columns = (
        "line_id",
        "msisdn",
        "age",
        "new_category",
        "domain",
        "store_id",
        "type_ad",
    )
    return (
        log.read(message_id="bigint")
        .join(lineage, "message_id", "left")
        .join(broadcast_if_small(ranks), "domain", "left")
        .select(*voucher_columns, "gold_category", "access_count", "rank")
    )

"""Streaming dashboards over the voucher log.

Vouchers are counted no matter how late they arrive, so the aggregations have no watermark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from offerlake.functions.clock import HOUR, period_start
from offerlake.plans.rankings import (
    CATEGORY_DOMAIN_KEY,
    RANKING_COLUMNS,
    compute_access_counts,
    rank_domains,
)
from offerlake.sources.keyed_table import KeyedTable
from offerlake.sources.lake import read_table, table_path
from offerlake.streaming.job import DEFAULT_INCREMENTS, StreamJob
from offerlake.targeting.rules import CATEGORY, DOMAIN, LOCATION

_RULE_COUNT_COLUMNS = {
    "by_location": LOCATION,
    "by_category": CATEGORY,
    "by_domain": DOMAIN,
}
_HOURLY_COLUMNS = {
    "hour_start": "timestamp",
    **dict.fromkeys(["store_id", "vouchers", *_RULE_COUNT_COLUMNS], "bigint"),
    "last_created_at": "timestamp",
}


class HourlyVouchers(StreamJob):
    """Counts vouchers per hour, store and rule. Each micro-batch upserts only the changed rows."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        path = table_path(self.folder, "hourly_vouchers")
        keys = ["hour_start", "store_id"]
        self.hours = KeyedTable(spark, path, _HOURLY_COLUMNS, "batch_id", keys)

    def transform(self, stream: DataFrame) -> DataFrame:
        hour_start = period_start("created_at", HOUR).alias("hour_start")
        rule = col("type_ad")
        return stream.groupBy(hour_start, "store_id").agg(
            count("*").alias("vouchers"),
            *(
                count_if(rule == code).alias(name)
                for name, code in _RULE_COUNT_COLUMNS.items()
            ),
            F.max("created_at").alias("last_created_at"),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.hours.upsert(batch, batch_id)

    def read(self) -> DataFrame:
        return self.hours.read_snapshot().drop("batch_id")


class LiveTopDomains(StreamJob):
    """Writes a full snapshot of the top domains per category after each micro-batch.

    Counts never decrease, so only the previous top domains and the updated (category, domain)
    pairs need to be ranked.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.rankings = self.table("top_domains", RANKING_COLUMNS)

    def transform(self, stream: DataFrame) -> DataFrame:
        return compute_access_counts(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        candidates = batch.unionByName(
            self.rankings.read_version(batch_id - 1).drop("rank")
        )
        counts = candidates.groupBy(*CATEGORY_DOMAIN_KEY).agg(
            F.max("access_count").alias("access_count")
        )
        self.rankings.write(rank_domains(counts), batch_id)

    def read(self) -> DataFrame:
        return self.rankings.read_version(max(self.rankings.list_versions(), default=0))


def stream_voucher_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    increments: int = DEFAULT_INCREMENTS,
) -> DataFrame:
    """Replay the voucher log, incrementally updating hourly counts per store and rule."""
    voucher_log = read_table(spark, data_dir, "log_voucher")
    return HourlyVouchers(spark, output_dir).replay(voucher_log, "id", increments)


def stream_top_domains(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    increments: int = DEFAULT_INCREMENTS,
) -> DataFrame:
    """Replay the voucher log, incrementally updating the top domains per category."""
    voucher_log = read_table(spark, data_dir, "log_voucher")
    return LiveTopDomains(spark, output_dir).replay(voucher_log, "id", increments)

"""Exact audience overlaps for stores and domains."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from offerlake.functions.text import is_non_empty
from offerlake.operators.overlap import Audiences
from offerlake.operators.ranking import top_rows
from offerlake.sources.lake import read_table
from offerlake.workspace import materialize

MIN_SHARED_SUBSCRIBERS = 5


def store_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared voucher recipient count and Jaccard similarity for each pair of stores."""
    recipients = _get_store_recipients(read_table(spark, data_dir, "log_voucher"))
    size_a = col("size_a")
    size_b = col("size_b")
    shared = col("shared")
    overlaps = Audiences.of(recipients, "store_id").overlaps()
    return overlaps.select(
        col("name_a").alias("store_a"),
        col("name_b").alias("store_b"),
        size_a.alias("audience_a"),
        size_b.alias("audience_b"),
        shared,
        (shared / (size_a + size_b - shared)).alias("jaccard"),
    )


def domain_affinity(
    spark: SparkSession,
    data_dir: str,
    *,
    least_shared: int = MIN_SHARED_SUBSCRIBERS,
    one_in: int = 200
) -> DataFrame:
    """Compute the lift of each domain pair that meets the minimum support.

    A pair must share at least ``least_shared`` visitors and at least ``1 / one_in`` of all
    visitors. Domains below that threshold cannot form a qualifying pair, so they are pruned first,
    which removes the long tail.
    """
    visitors = _get_domain_visitors(read_table(spark, data_dir, "dpi_events"))
    subscriber_count = visitors.select("msisdn").distinct().count()
    min_support = max(least_shared, math.ceil(subscriber_count / one_in))
    size_a = col("size_a")
    size_b = col("size_b")
    shared = col("shared")
    overlaps = Audiences.of(visitors, "domain", min_support).overlaps(
        least_shared=min_support
    )
    return overlaps.select(
        col("name_a").alias("domain_a"),
        col("name_b").alias("domain_b"),
        size_a.alias("visitors_a"),
        size_b.alias("visitors_b"),
        shared,
        (shared * float(subscriber_count) / (size_a.cast("double") * size_b)).alias(
            "lift"
        ),
    )


def suggest_target_domains(
    spark: SparkSession,
    data_dir: str,
    *,
    suggestions: int = 3,
    least_shared: int = MIN_SHARED_SUBSCRIBERS
) -> DataFrame:
    """Suggest new domains per store, ranked by the share of visitors who received its vouchers."""
    voucher_log = read_table(spark, data_dir, "log_voucher").filter(
        is_non_empty("msisdn")
    )
    store_audiences = Audiences.of(_get_store_recipients(voucher_log), "store_id")
    visitors = _get_domain_visitors(read_table(spark, data_dir, "dpi_events"))
    candidates = store_audiences.overlaps(
        Audiences.of(visitors, "domain", least_shared), least_shared
    )
    candidates = candidates.select(
        col("name_a").alias("store_id"),
        col("name_b").alias("domain"),
        "shared",
        col("size_b").alias("visitors"),
        (col("shared") / col("size_b")).alias("share"),
    )
    targeted = read_table(spark, data_dir, "store_target_domains")
    untargeted = candidates.join(targeted, ["store_id", "domain"], "left_anti")
    top_domains = top_rows(
        untargeted, ["store_id"], [desc("share"), desc("shared"), "domain"], suggestions
    )
    return top_domains.select(
        "store_id", "position", "domain", "shared", "visitors", "share"
    )


def _get_store_recipients(voucher_log: DataFrame) -> DataFrame:
    return materialize(voucher_log.select("msisdn", "store_id").dropna().distinct())


def _get_domain_visitors(events: DataFrame) -> DataFrame:
    visits = events.filter(is_non_empty("msisdn") & is_non_empty("domain"))
    return materialize(visits.select("msisdn", "domain").distinct())

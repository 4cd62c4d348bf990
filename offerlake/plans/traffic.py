"""Reports on all subscriber browsing traffic, whether or not it triggers a voucher."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from offerlake.functions.text import blank_to_null, is_non_empty
from offerlake.operators.joins import join_skewed
from offerlake.operators.ranking import top_ranks, top_rows
from offerlake.operators.sessions import (
    as_spans,
    span_merge_aggregates,
    number_sessions,
    period,
)
from offerlake.plans.rankings import TOP_RANKS
from offerlake.sources.lake import read_table
from offerlake.targeting.campaigns import get_store_domain_pairs
from offerlake.workspace import materialize


def aggregate_domain_traffic(events: DataFrame) -> DataFrame:
    """Count ``visits`` and distinct ``visitors`` per domain."""
    return events.groupBy("domain").agg(
        count("*").alias("visits"),
        count_distinct(blank_to_null("msisdn")).alias("visitors"),
    )


def top_visited_domains(
    spark: SparkSession, data_dir: str, *, ranks: int = TOP_RANKS
) -> DataFrame:
    """Return the most visited domains per catalog category, and how many stores target each."""
    traffic = aggregate_domain_traffic(
        read_table(spark, data_dir, "dpi_events").filter(is_non_empty("domain"))
    )
    categorized = traffic.join(
        read_table(spark, data_dir, "domain_data"), "domain", "left"
    ).select(
        "domain", blank_to_null("category").alias("category"), "visits", "visitors"
    )
    store_counts = (
        get_store_domain_pairs(read_table(spark, data_dir, "store_target_domains"))
        .groupBy("domain")
        .agg(count("*").alias("targeting_stores"))
    )
    top_domains = top_ranks(categorized, ["category"], "visits", ranks)
    return top_domains.join(store_counts, "domain", "left").fillna(
        {"targeting_stores": 0}
    )


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visited domain's catalog status: missing, unlabelled, conflict or ok.

    A conflict means the catalog category differs from the one that the probes report most often.
    """
    visited = (
        read_table(spark, data_dir, "dpi_events")
        .filter(is_non_empty("domain"))
        .groupBy("domain", "new_category")
        .count()
        .groupBy("domain")
        .agg(
            F.sum("count").alias("visits"),
            most_frequent_category().alias("usual_category"),
        )
    )
    catalog = read_table(spark, data_dir, "domain_data").select(
        "domain",
        blank_to_null("category").alias("catalog_category"),
        lit(True).alias("listed"),
    )
    status = (
        when(col("listed").isNull(), "missing")
        .when(col("catalog_category").isNull(), "unlabelled")
        .when(col("usual_category") != col("catalog_category"), "conflict")
        .otherwise("ok")
    )
    return (
        visited.join(catalog, "domain", "left")
        .withColumn("status", status)
        .drop("listed")
    )


def subscriber_interests(
    spark: SparkSession, data_dir: str, *, favourites: int = 5
) -> DataFrame:
    """Return each subscriber's most visited category and domains, with their age and gender."""
    events = read_table(spark, data_dir, "dpi_events").filter(is_non_empty("msisdn"))
    labelled_count = when(is_non_empty("new_category"), col("count"))
    category_stats = (
        events.groupBy("msisdn", "new_category")
        .agg(count("*").alias("count"), F.max("event_time").alias("last_seen"))
        .groupBy("msisdn")
        .agg(
            F.sum("count").alias("events"),
            most_frequent_category().alias("top_category"),
            (F.max(labelled_count) / F.sum(labelled_count)).alias("top_share"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    visit_counts = materialize(
        events.filter(is_non_empty("domain")).groupBy("msisdn", "domain").count()
    )
    domain_counts = visit_counts.groupBy("msisdn").agg(count("*").alias("domains"))
    sorted_domains = sort_array(collect_list(struct("position", "domain")))["domain"]
    top_domains = (
        top_rows(visit_counts, ["msisdn"], [desc("count"), "domain"], favourites)
        .groupBy("msisdn")
        .agg(sorted_domains.alias("top_domains"))
    )
    return (
        category_stats.join(domain_counts, "msisdn", "left")
        .join(top_domains, "msisdn", "left")
        .join(read_table(spark, data_dir, "crm_data"), "msisdn", "left")
        .select(
            "msisdn",
            "age",
            "gender",
            "events",
            zeroifnull("domains").alias("domains"),
            "top_category",
            "top_share",
            coalesce("top_domains", array()).alias("top_domains"),
            "last_seen",
        )
    )


def browsing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each subscriber's events, splitting on inactivity gaps of over 30 minutes."""
    events = read_table(spark, data_dir, "dpi_events")
    spans = as_spans(
        events.filter(is_non_empty("msisdn") & col("event_time").isNotNull())
    )
    session_numbers = number_sessions(spans).select("msisdn", "period", "session_no")
    spans = spans.withColumns({"period": period(), "domain": blank_to_null("domain")})
    sessionized = join_skewed(
        spans, session_numbers, ["msisdn", "period"], "inner", spread_by="event_id"
    )
    sort_key = when(col("domain").isNotNull(), struct("event_time", "event_id"))
    return sessionized.groupBy("msisdn", "session_no").agg(
        *span_merge_aggregates(),
        count_distinct("domain").alias("domains"),
        min_by("domain", sort_key).alias("entry_domain"),
        max_by("domain", sort_key).alias("exit_domain"),
    )


def most_frequent_category() -> Column:
    """Return the non-empty category with the highest ``count``, breaking ties by ascending name."""
    sort_key = when(is_non_empty("new_category"), struct(-col("count"), "new_category"))
    return min_by("new_category", sort_key)

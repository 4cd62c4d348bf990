"""Targeting diagnostics: the event funnel, store win rates and the voucher audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    lit,
    min_by,
    size,
    struct,
    when,
)

from offerlake.functions.clock import utc_date
from offerlake.functions.text import blank_to_null
from offerlake.operators.joins import broadcast_if_small, join_skewed
from offerlake.operators.spatial import with_position
from offerlake.session import HOT_KEY_ROWS, get_setting
from offerlake.sources.lake import read_table
from offerlake.targeting.campaigns import get_store_domain_pairs
from offerlake.targeting.eligibility import has_valid_position
from offerlake.targeting.inputs import read_eligible_events, read_events, read_rulebook
from offerlake.targeting.rules import CATEGORY, DOMAIN, LOCATION, within_age_band
from offerlake.workspace import materialize, materialize_as_table


def targeting_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all events by day and outcome: the rule that issued a voucher, or why none did."""
    profiles = read_table(spark, data_dir, "crm_data")
    profiles = profiles.select("msisdn", "age", lit(True).alias("known"))
    events = read_events(spark, data_dir)
    events = with_position(
        join_skewed(events, profiles, ["msisdn"], "left", spread_by="event_id")
    )
    rule = col("type_ad")
    outcome = (
        when(col("known").isNull(), "unknown_subscriber")
        .when(col("age").isNull(), "no_age")
        .when(~has_valid_position(), "bad_coordinates")
        .when(rule == LOCATION, "location")
        .when(rule == CATEGORY, "category")
        .when(rule == DOMAIN, "domain")
        .otherwise("no_match")
    )
    return (
        read_rulebook(spark, data_dir)
        .decide(events)
        .groupBy(
            utc_date("received_at").alias("received_date"), outcome.alias("outcome")
        )
        .agg(count("*").alias("events"))
    )


def campaign_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's matched events, matched subscribers, events won and top competitor.

    Events are pre-aggregated by their array of matching stores, so individual events are never
    exploded.
    """
    matched = read_rulebook(spark, data_dir).matching_slots(
        read_eligible_events(spark, data_dir)
    )
    match_sets = materialize_as_table(matched.groupBy("msisdn", "slots").count())
    store_id = col("store_id")
    winner = col("winner")
    events = col("events")
    exploded_store_id = explode("slots").alias("store_id")
    win_stats = (
        match_sets.groupBy("slots")
        .agg(F.sum("count").alias("events"))
        .select(exploded_store_id, get("slots", 0).alias("winner"), events)
        .groupBy(store_id, winner)
        .agg(F.sum(events).alias("events"))
        .groupBy(store_id)
        .agg(
            F.sum(events).alias("matched"),
            F.sum(when(winner == store_id, events)).alias("won"),
            min_by(winner, when(winner != store_id, struct(-events, winner))).alias(
                "top_rival"
            ),
        )
    )
    count_columns = ["matched", "audience", "won"]
    return (
        read_table(spark, data_dir, "ads_config")
        .join(win_stats, "store_id", "left")
        .join(_count_matched_subscribers(match_sets), "store_id", "left")
        .select("store_id", *count_columns, "top_rival")
        .fillna(0, count_columns)
    )


def rule_order_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each store's wins would change if rule order took precedence over store order."""
    decisions = read_rulebook(spark, data_dir).decide(
        read_eligible_events(spark, data_dir)
    )
    alt_winner = coalesce("first_location", "first_domain", "first_category")
    winner_pairs = decisions.groupBy("slot", alt_winner.alias("alternative")).count()
    won_current, won_alt = (
        col("store_id") == col(winner) for winner in ("slot", "alternative")
    )
    win_conditions = {
        "won_today": won_current,
        "won_alternative": won_alt,
        "won_both": won_current & won_alt,
    }
    totals = (
        winner_pairs.withColumn(
            "store_id", explode(array_distinct(array("slot", "alternative")))
        )
        .groupBy("store_id")
        .agg(
            *(
                F.sum(when(won, col("count"))).alias(name)
                for name, won in win_conditions.items()
            )
        )
    )
    stores = read_table(spark, data_dir, "ads_config").select("store_id")
    return stores.join(totals, "store_id", "left").fillna(0, list(win_conditions))


def audit_voucher_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged vouchers that fail validation against the current campaigns and CRM data.

    Each row reports its first failed check. Distance is not checked, because the log has no
    coordinates.
    """
    match_flag = lit(True)
    subscribers = read_table(spark, data_dir, "crm_data").select(
        "msisdn", match_flag.alias("known")
    )
    stores = read_table(spark, data_dir, "ads_config").select(
        "store_id", "min_age", "max_age", "target_category", match_flag.alias("running")
    )
    targets = get_store_domain_pairs(
        read_table(spark, data_dir, "store_target_domains")
    )
    targets = targets.withColumn("targeted", match_flag)

    rule = col("type_ad")
    in_age_band = coalesce(within_age_band(), lit(False))
    same_category = blank_to_null("new_category").eqNullSafe(
        blank_to_null("target_category")
    )
    finding = (
        when(col("known").isNull(), "unknown_subscriber")
        .when(col("running").isNull(), "unknown_store")
        .when(rule.isNull() | ~rule.isin(LOCATION, CATEGORY, DOMAIN), "bad_type")
        .when((rule != DOMAIN) & ~in_age_band, "outside_age_band")
        .when((rule == CATEGORY) & ~same_category, "category_differs")
        .when((rule == DOMAIN) & col("targeted").isNull(), "domain_not_targeted")
    )
    voucher_log = read_table(spark, data_dir, "log_voucher")
    return (
        join_skewed(voucher_log, subscribers, ["msisdn"], "left", spread_by="id")
        .join(broadcast_if_small(stores), "store_id", "left")
        .join(broadcast_if_small(targets), ["store_id", "domain"], "left")
        .select("id", "store_id", "type_ad", finding.alias("finding"))
        .filter(col("finding").isNotNull())
    )


def _count_matched_subscribers(match_sets: DataFrame) -> DataFrame:
    """Count the distinct subscribers matched by each store.

    A subscriber's match sets mostly repeat the same stores, so they are merged before exploding.
    Hot keys, such as shared phone lines, have too many sets to collect, so theirs are exploded
    map-side instead.
    """
    entry_counts = match_sets.groupBy("msisdn").agg(
        F.sum(size("slots")).alias("entries")
    )
    is_hot = col("entries") >= get_setting(match_sets.sparkSession, HOT_KEY_ROWS)
    hot_keys = broadcast_if_small(
        materialize(entry_counts.filter(is_hot).select("msisdn"))
    )
    exploded_store_id = explode("slots").alias("store_id")
    hot_pairs = (
        match_sets.join(hot_keys, "msisdn", "left_semi")
        .select("msisdn", exploded_store_id)
        .distinct()
    )
    return (
        match_sets.join(hot_keys, "msisdn", "left_anti")
        .groupBy("msisdn")
        .agg(array_distinct(flatten(collect_list("slots"))).alias("slots"))
        .select("msisdn", exploded_store_id)
        .union(hot_pairs)
        .groupBy("store_id")
        .agg(count("msisdn").alias("audience"))
    )

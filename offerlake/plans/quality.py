"""Data quality reports. Targeting matches text exactly, so small errors cause missed vouchers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    length,
    lit,
    lower,
    regexp_replace,
    right,
    trim,
    when,
)

from offerlake.functions.clock import HOUR, to_micros, micros_between, utc_date
from offerlake.functions.geo import is_valid_coordinate
from offerlake.functions.text import blank_to_null, is_non_empty
from offerlake.operators.spatial import with_position
from offerlake.sources.lake import read_table
from offerlake.targeting.campaigns import get_store_domain_pairs
from offerlake.targeting.eligibility import has_valid_position


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events failing each check, by arrival date and province, to detect a faulty probe."""
    delay_micros = micros_between("event_time", "received_at")
    failure_conditions = {
        "no_number": ~is_non_empty("msisdn"),
        "no_domain": ~is_non_empty("domain"),
        "no_category": ~is_non_empty("new_category"),
        "unreadable_position": ~has_valid_position(),
        "off_the_map": has_valid_position() & ~is_valid_coordinate("lat", "lon"),
        "no_time": col("event_time").isNull(),
        "from_the_future": delay_micros < 0,
        "over_an_hour_late": delay_micros > to_micros(HOUR),
    }
    return (
        with_position(read_table(spark, data_dir, "dpi_events"))
        .groupBy(
            utc_date("received_at").alias("received_date"),
            blank_to_null("province_id").alias("province_id"),
        )
        .agg(
            count("*").alias("events"),
            *(
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
        )
    )


def recoverable_subscribers(
    spark: SparkSession, data_dir: str, *, digits: int = 9
) -> DataFrame:
    """Match unknown MSISDNs to CRM subscribers by suffix, and count their events.

    Comparing only the last ``digits`` digits tolerates prefixes, padding and dropped leading zeros.
    A suffix shared by several CRM subscribers is ambiguous and is never matched.
    """
    msisdn_digits = regexp_replace("msisdn", r"\D", "")
    suffix = when(length(msisdn_digits) >= digits, right(msisdn_digits, lit(digits)))
    profiles = read_table(spark, data_dir, "crm_data")
    suffix_lookup = (
        profiles.groupBy(suffix.alias("ending"))
        .agg(F.min("msisdn").alias("crm_msisdn"), count("*").alias("owners"))
        .filter(col("owners") == 1)
    )
    return (
        read_table(spark, data_dir, "dpi_events")
        .groupBy("msisdn")
        .agg(count("*").alias("events"))
        .join(profiles, "msisdn", "left_anti")
        .withColumn("ending", suffix)
        .join(suffix_lookup, "ending")
        .select("msisdn", "crm_msisdn", "events")
    )


def near_miss_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visited domains differing from a store target only by case, padding or "www." prefix."""
    targets = get_store_domain_pairs(
        read_table(spark, data_dir, "store_target_domains")
    )
    normalized_targets = targets.groupBy(
        "store_id", _normalized_host().alias("host")
    ).agg(F.min("domain").alias("target_domain"))
    return (
        read_table(spark, data_dir, "dpi_events")
        .filter(is_non_empty("domain"))
        .groupBy("domain")
        .agg(count("*").alias("visits"))
        .withColumn("host", _normalized_host())
        .join(normalized_targets, "host")
        .join(targets, ["store_id", "domain"], "left_anti")
        .select("store_id", "domain", "target_domain", "visits")
    )


def _normalized_host() -> Column:
    return regexp_replace(lower(trim("domain")), r"^www\.", "")

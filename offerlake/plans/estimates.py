"""Approximate reports built on mergeable sketches of bounded size."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from offerlake.functions.clock import micros_between, is_on_dates, utc_date
from offerlake.functions.text import blank_to_null, is_non_empty
from offerlake.operators.sequences import assign_ids
from offerlake.sources.lake import read_table, replace_dates, replace_table, table_path
from offerlake.workspace import resolve_output_folder

# 2^14 entries give both HLL and Theta sketches a standard error of about 0.8%.
_LOG_SKETCH_ENTRIES = 14
_QUANTILE_ACCURACY = 10_000


def trailing_reach(sketches: DataFrame, days: int) -> DataFrame:
    """Count vouchers and estimate reach over a trailing ``days``-day window per sketch date."""
    window_end_dates = sequence("log_date", date_add("log_date", days - 1))
    return (
        sketches.withColumn("last_date", explode(window_end_dates))
        .groupBy("store_id", "last_date")
        .agg(
            F.max("log_date").alias("log_date"),
            F.sum("vouchers").alias("vouchers"),
            hll_sketch_estimate(hll_union_agg("recipients")).alias("reach"),
        )
        .filter(col("log_date") == col("last_date"))
        .drop("last_date")
    )


def approx_store_reach(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days: int = 7,
    dates: Sequence[date] = (),
) -> DataFrame:
    """Estimate distinct recipients per store over a trailing window from stored daily HLL sketches.

    If ``dates`` is given, only the sketches for those dates are rebuilt from the voucher log.
    """
    log = read_table(spark, data_dir, "log_voucher").dropna(
        subset=["store_id", "msisdn"]
    )
    log = log.filter(is_on_dates("created_at", dates)).withColumn(
        "log_date", utc_date("created_at")
    )
    # Hash the msisdn first because the HLL sketch ignores empty strings.
    sketches = log.groupBy("store_id", "log_date").agg(
        count("*").alias("vouchers"),
        hll_sketch_agg(xxhash64("msisdn"), _LOG_SKETCH_ENTRIES).alias("recipients"),
    )
    path = table_path(resolve_output_folder(spark, output_dir), "store_day_sketches")
    return trailing_reach(replace_dates(sketches, path, "log_date", dates), days)


def approx_heavy_domains(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Return all domains with at least ``share`` of a category's visits, and none below half that.

    The frequent-items sketch has an error bound of 3.5 / max_tracked of the total. Tracking
    20 / share items keeps the error below share / 4, so the threshold is 0.75 * share.
    """
    max_tracked = int(20 / share)
    top_k = int(2 / share)
    return (
        read_table(spark, data_dir, "dpi_events")
        .filter(is_non_empty("domain") & is_non_empty("new_category"))
        .groupBy("new_category")
        .agg(
            expr(f"approx_top_k(domain, {top_k}, {max_tracked})").alias("leaders"),
            count("*").alias("category_events"),
        )
        .select(
            "new_category",
            inline("leaders").alias("domain", "visits"),
            "category_events",
        )
        .filter(col("visits") >= col("category_events") * share * 0.75)
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 event arrival delay in seconds for each province."""
    percentiles = (50, 90, 99)
    delay = micros_between("event_time", "received_at") / 1e6
    quantiles = percentile_approx(
        delay, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        read_table(spark, data_dir, "dpi_events")
        .filter(col("event_time").isNotNull())
        .groupBy(blank_to_null("province_id").alias("province_id"))
        .agg(
            count("*").alias("events"),
            *(quantiles[index].alias(f"p{p}") for index, p in enumerate(percentiles)),
        )
    )


def approx_category_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of categories.

    The self-join runs on stored Theta sketches, one per category, never on subscribers or events.
    """
    sketches = (
        read_table(spark, data_dir, "dpi_events")
        .filter(is_non_empty("msisdn") & is_non_empty("new_category"))
        .groupBy("new_category")
        .agg(theta_sketch_agg("msisdn", _LOG_SKETCH_ENTRIES).alias("audience"))
    )
    path = table_path(resolve_output_folder(spark, output_dir), "category_sketches")
    indexed = assign_ids(replace_table(sketches, path), ["new_category"], "number")
    left = indexed.toDF("category_a", "audience_a", "earlier")
    right = indexed.toDF("category_b", "audience_b", "number").filter(col("number") > 1)
    preceding_ids = explode(sequence(lit(1), col("number") - 1))
    union = theta_union("audience_a", "audience_b", _LOG_SKETCH_ENTRIES)
    shared = theta_sketch_estimate(theta_intersection("audience_a", "audience_b"))
    return (
        right.withColumn("earlier", preceding_ids)
        .join(left, "earlier")
        .withColumn("combined", theta_sketch_estimate(union))
        .select(
            "category_a",
            "category_b",
            "combined",
            least(shared, "combined").alias("shared"),
        )
    )

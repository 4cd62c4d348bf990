"""Aggregate tables for the voucher dashboard."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    grouping_id,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    timestamp_micros,
    when,
)

from offerlake.functions.clock import (
    HOUR,
    to_micros,
    is_on_dates,
    period_index,
    utc_date,
)
from offerlake.functions.demographics import age_decade
from offerlake.sources.lake import read_table, replace_dates, table_path
from offerlake.workspace import resolve_output_folder

_BASELINE_DAYS = 7
_SPIKE_FACTOR = 2
_SPIKE_MARGIN = 10


def voucher_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    dates: Sequence[date] = (),
) -> DataFrame:
    """Write voucher and subscriber counts by day, store and rule.

    If ``dates`` is given, only those dates are recomputed. A renamed store appears under the last
    name logged for it in the group.
    """
    voucher_log = read_table(spark, data_dir, "log_voucher").filter(
        is_on_dates("created_at", dates)
    )
    id_if_named = when(col("store_name").isNotNull(), col("id"))
    summary = voucher_log.groupBy(
        utc_date("created_at").alias("log_date"), "store_id", "type_ad"
    ).agg(
        max_by("store_name", id_if_named).alias("store_name"),
        count("*").alias("vouchers"),
        count_distinct("msisdn").alias("subscribers"),
    )
    path = table_path(resolve_output_folder(spark, output_dir), "voucher_summary")
    return replace_dates(summary, path, "log_date", dates)


def voucher_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vouchers and subscribers by province, gender, age decade and rule, with all subtotals.

    ``level`` is the grouping id: one bit per rolled-up dimension, with province as the highest bit.
    """
    dimensions = ["province_id", "gender", "age_decade", "type_ad"]
    voucher_log = read_table(spark, data_dir, "log_voucher").withColumn(
        "age_decade", age_decade("age")
    )
    # Pre-aggregate per subscriber so the cube does not expand the raw log sixteenfold.
    return (
        voucher_log.groupBy(*dimensions, "msisdn")
        .count()
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("count").alias("vouchers"),
            count_distinct("msisdn").alias("subscribers"),
        )
        .select("level", *dimensions, "vouchers", "subscribers")
    )


def voucher_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 90th percentile and maximum vouchers per recipient for each store.

    The percentiles are exact. They are computed from a histogram to avoid sorting the recipients.
    """
    histogram = (
        read_table(spark, data_dir, "log_voucher")
        .dropna(subset=["store_id", "msisdn"])
        .groupBy("store_id", "msisdn")
        .agg(count("*").alias("received"))
        .groupBy("store_id", "received")
        .agg(count("*").alias("recipients"))
    )
    store_window = Window.partitionBy("store_id")
    received = col("received")
    recipients = col("recipients")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum(recipients).over(store_window.orderBy(received)),
            "total": F.sum(recipients).over(store_window),
        }
    )

    def percentile(percent: int) -> Column:
        meets_threshold = col("so_far") * 100 >= col("total") * percent
        return F.min(when(meets_threshold, received)).alias(f"p{percent}")

    return cumulative.groupBy("store_id").agg(
        F.sum(recipients).alias("subscribers"),
        F.sum(recipients * received).alias("vouchers"),
        F.sum(when(received == 1, recipients).otherwise(0)).alias("once_only"),
        percentile(50),
        percentile(90),
        F.max(received).alias("most"),
    )


def voucher_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes in hourly voucher counts against that hour's median over the prior seven days.

    A restart that replays the topic appears as a spike of duplicates, counted in ``repeats``.
    """
    voucher_log = read_table(spark, data_dir, "log_voucher")
    hour = period_index("created_at", HOUR).alias("hour")
    hourly_counts = voucher_log.groupBy(hour).agg(count("*").alias("vouchers"))
    deduped_counts = (
        deduplicate_vouchers(voucher_log)
        .groupBy(hour)
        .agg(count("*").alias("originals"))
    )
    hour_spine = hourly_counts.agg(
        explode(sequence(F.min("hour"), F.max("hour"))).alias("hour")
    )

    hour_window = Window.partitionBy(pmod("hour", 24)).orderBy("hour")
    prior_counts = sort_array(
        collect_list("vouchers").over(hour_window.rowsBetween(-_BASELINE_DAYS, -1))
    )
    vouchers = col("vouchers")
    baseline = col("baseline")
    is_spike = (vouchers > baseline * _SPIKE_FACTOR) & (
        vouchers >= baseline + _SPIKE_MARGIN
    )
    return (
        hour_spine.join(hourly_counts, "hour", "left")
        .join(deduped_counts, "hour", "left")
        .fillna(0)
        .withColumn(
            "baseline",
            when(
                size(prior_counts) == _BASELINE_DAYS, prior_counts[_BASELINE_DAYS // 2]
            ),
        )
        .select(
            timestamp_micros(col("hour") * to_micros(HOUR)).alias("hour_start"),
            vouchers,
            (vouchers - col("originals")).alias("repeats"),
            baseline,
            coalesce(is_spike, lit(False)).alias("spike"),
        )
    )


def deduplicate_vouchers(voucher_log: DataFrame) -> DataFrame:
    """Drop ``id`` and deduplicate on all columns except ``created_at``, keeping the earliest."""
    dedup_columns = [
        name for name in voucher_log.columns if name not in ("id", "created_at")
    ]
    return voucher_log.groupBy(*dedup_columns).agg(
        F.min("created_at").alias("created_at")
    )

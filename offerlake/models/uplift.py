"""Observational estimates of the incremental store visits caused by vouchers.

There is no randomized control group, so recipients serve as their own controls. An episode starts
when a subscriber receives a voucher from a store that sent them none in the preceding day. The day
after the voucher is the treatment window. The control windows are the same hours one week earlier
and one week later, provided they are unaffected by that store's vouchers.

This controls for time-invariant subscriber and store effects and for weekly seasonality. It does not
control for same-day confounders that drive both voucher and visit, such as being in the area, so the
estimate for the location rule should be treated as an upper bound. Where vouchers were withheld at
random, ``measure_trial_uplift`` needs none of these assumptions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    grouping,
    isnotnull,
    least,
    lit,
    nullif,
    sqrt,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from offerlake.functions.clock import DAY, to_micros, period_index
from offerlake.functions.demographics import age_decade, known_gender
from offerlake.functions.text import is_non_empty
from offerlake.operators.sequences import with_preceding_aggregates
from offerlake.plans.geography import (
    VISIT_WINDOW,
    filter_by_active_campaigns,
    detect_store_visits,
    with_minutes_to_visit,
)
from offerlake.sources.lake import read_table
from offerlake.workspace import materialize

_RECIPIENT_KEY = ["msisdn", "store_id"]
_WEEK_MICROS = to_micros(7 * DAY)
_VISIT_WINDOW_MICROS = to_micros(VISIT_WINDOW)
# Minimum fraction of typical daily event volume for a day to count as observed.
_MIN_DAILY_SHARE = 0.1


def estimate_voucher_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental store visits from vouchers, per rule and per audience within each rule.

    ``uplift`` is the treatment visit rate minus the control visit rate, over episodes that have a
    control window (``compared``). Standard errors are clustered by subscriber. Rows flagged
    ``all_audiences`` are per-rule subtotals.
    """
    events = read_table(spark, data_dir, "dpi_events")
    campaigns = read_table(spark, data_dir, "ads_config")
    voucher_log = read_table(spark, data_dir, "log_voucher").filter(
        is_non_empty("msisdn")
    )
    vouchers = filter_by_active_campaigns(voucher_log, campaigns).select(
        *_RECIPIENT_KEY, "id", "type_ad", unix_micros("created_at").alias("time")
    )
    windows = _filter_observed_windows(_build_episode_windows(vouchers), events)
    windows = materialize(windows.withColumn("created_at", timestamp_micros("time")))
    outcomes = with_minutes_to_visit(
        windows, materialize(detect_store_visits(events, campaigns))
    )

    visited = col("minutes").isNotNull().cast("double")
    is_control = col("is_control")
    episodes = outcomes.groupBy("id", "msisdn", "type_ad").agg(
        F.max(when(~is_control, visited)).alias("treated"),
        avg(when(is_control, visited)).alias("control"),
    )
    is_paired = col("treated").isNotNull() & col("control").isNotNull()
    subscriber_stats = episodes.groupBy("msisdn", "type_ad").agg(
        count("treated").alias("episodes"),
        count_if(is_paired).alias("compared"),
        *(
            F.sum(when(is_paired, col(arm))).alias(arm)
            for arm in ("treated", "control")
        ),
    )
    demographics = read_table(spark, data_dir, "crm_data").select(
        "msisdn",
        known_gender("gender").alias("gender"),
        age_decade("age").alias("age_decade"),
    )
    return _summarize_uplift(
        subscriber_stats.filter("episodes > 0").join(demographics, "msisdn", "left")
    )


def _build_episode_windows(vouchers: DataFrame) -> DataFrame:
    """Return the start ``time`` of each episode's treatment and control windows."""
    time = col("time")
    previous_time = col("previous")
    with_previous = with_preceding_aggregates(
        vouchers, _RECIPIENT_KEY, ["time", "id"], latest={"previous": time}
    )
    episodes = with_previous.filter(
        previous_time.isNull() | (time - previous_time >= _VISIT_WINDOW_MICROS)
    ).drop("previous")
    episodes = materialize(episodes)

    # Order control windows by end time, so the voucher lookback covers the window and the day before.
    control_ends = episodes.withColumn(
        "time", explode(array(time - _WEEK_MICROS, time + _WEEK_MICROS))
    )
    control_ends = control_ends.withColumns(
        {"time": time + _VISIT_WINDOW_MICROS, "is_control": lit(True)}
    )
    timeline = vouchers.withColumn("is_control", lit(False)).unionByName(control_ends)
    last_voucher = {"previous": when(~col("is_control"), time)}
    controls = (
        with_preceding_aggregates(
            timeline, _RECIPIENT_KEY, ["time", "is_control", "id"], latest=last_voucher
        )
        .filter(
            col("is_control")
            & (
                previous_time.isNull()
                | (time - previous_time >= 2 * _VISIT_WINDOW_MICROS)
            )
        )
        .withColumn("time", time - _VISIT_WINDOW_MICROS)
    )
    return episodes.withColumn("is_control", lit(False)).unionByName(
        controls.drop("previous")
    )


def _filter_observed_windows(windows: DataFrame, events: DataFrame) -> DataFrame:
    """Keep only windows that fall entirely within the observation period.

    The period is measured in event time, so late-arriving events do not extend it. Event time is
    capped at ``received_at``, since an event cannot occur after it arrives. Low-volume days are
    excluded so that a few events with clock skew do not make a day count as observed.
    """
    event_time = when(isnotnull("event_time"), least("event_time", "received_at"))
    daily_stats = events.groupBy(period_index(event_time, DAY).alias("day")).agg(
        count("*").cast("double").alias("events"),
        unix_micros(F.min(event_time)).alias("first"),
        unix_micros(F.max(event_time)).alias("last"),
    )
    daily_stats = materialize(daily_stats.dropna())
    event_count = col("events")
    typical_count = daily_stats.agg(F.sum(event_count**2) / F.sum(event_count)).scalar()
    observed_days = daily_stats.filter(event_count >= typical_count * _MIN_DAILY_SHARE)
    min_time, max_time, day_indices = observed_days.agg(
        F.min("first"), F.max("last"), collect_list("day")
    ).first()
    start = col("time")
    end = col("time") + _VISIT_WINDOW_MICROS
    start_observed, end_observed = (
        floor(time / to_micros(DAY)).isin(day_indices) for time in (start, end)
    )
    return windows.filter(
        (start >= lit(min_time))
        & (end <= lit(max_time))
        & start_observed
        & end_observed
    )


def _summarize_uplift(subscriber_stats: DataFrame) -> DataFrame:
    cluster_size = col("compared").cast("double")
    extra_visits = col("treated") - col("control")
    total_paired = nullif(F.sum(cluster_size), lit(0))
    uplift = F.sum(extra_visits) / total_paired
    residual_sum_squares = (
        F.sum(extra_visits**2)
        - 2 * uplift * F.sum(extra_visits * cluster_size)
        + uplift**2 * F.sum(cluster_size**2)
    )
    num_clusters = count(extra_visits)
    standard_error = (
        sqrt(F.abs(residual_sum_squares) * try_divide(num_clusters, num_clusters - 1))
        / total_paired
    )
    group_cols = ["type_ad", "gender", "age_decade"]
    return subscriber_stats.groupingSets([group_cols, ["type_ad"]], *group_cols).agg(
        (grouping("gender") == 1).alias("all_audiences"),
        F.sum("episodes").alias("episodes"),
        F.sum("compared").alias("compared"),
        (F.sum("treated") / total_paired).alias("visit_rate"),
        (F.sum("control") / total_paired).alias("control_rate"),
        uplift.alias("uplift"),
        standard_error.alias("standard_error"),
        F.sum(extra_visits).alias("extra_visits"),
    )

"""The effect of vouchers on store visits, measured in a randomized holdout trial."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    grouping,
    isnotnull,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from offerlake.functions.demographics import age_decade, known_gender
from offerlake.functions.text import is_non_empty
from offerlake.operators.ranking import first_row_per_key
from offerlake.plans.geography import (
    filter_by_active_campaigns,
    detect_store_visits,
    with_minutes_to_visit,
)
from offerlake.sources.lake import read_table
from offerlake.workspace import materialize


def measure_trial_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the visit rate uplift of treatment (voucher sent) over control (voucher withheld).

    The unit of randomization is the subscriber-store pair, so each pair counts once, under the arm
    and rule of its first decision. A visit is a location ping at the store within a day of that
    decision. Returns one row per rule and audience, plus an ``all_audiences`` subtotal per rule.
    """
    campaigns = read_table(spark, data_dir, "ads_config")
    decisions = read_table(spark, data_dir, "voucher_trials")
    decisions = decisions.filter(is_non_empty("msisdn") & isnotnull("held_out"))
    assignments = first_row_per_key(
        filter_by_active_campaigns(decisions, campaigns),
        keys=["msisdn", "store_id"],
        order=["decided_at", "trial_id"],
    ).withColumnsRenamed({"trial_id": "id", "decided_at": "created_at"})
    pings = read_table(spark, data_dir, "location_pings").select(
        col("ping_id").alias("event_id"),
        "msisdn",
        *(col(name).cast("string") for name in ("latitude", "longitude")),
        *(col("seen_at").alias(name) for name in ("event_time", "received_at")),
    )
    outcomes = with_minutes_to_visit(
        assignments, materialize(detect_store_visits(pings, campaigns))
    )
    demographics = read_table(spark, data_dir, "crm_data").select(
        "msisdn",
        known_gender("gender").alias("gender"),
        age_decade("age").alias("age_decade"),
    )

    visited = isnotnull("minutes").cast("double")
    treatment = when(~col("held_out"), visited)
    control = when(col("held_out"), visited)
    uplift = avg(treatment) - avg(control)
    group_cols = ["type_ad", "gender", "age_decade"]
    return (
        outcomes.join(demographics, "msisdn", "left")
        .groupingSets([group_cols, ["type_ad"]], *group_cols)
        .agg(
            (grouping("gender") == 1).alias("all_audiences"),
            count(treatment).alias("sent"),
            count(control).alias("withheld"),
            avg(treatment).alias("visit_rate"),
            avg(control).alias("control_rate"),
            uplift.alias("uplift"),
            sqrt(_variance_of_mean(treatment) + _variance_of_mean(control)).alias(
                "standard_error"
            ),
            (uplift * count(treatment)).alias("extra_visits"),
        )
    )


def _variance_of_mean(values: Column) -> Column:
    return try_divide(var_samp(values), count(values))

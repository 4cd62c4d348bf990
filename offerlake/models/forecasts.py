"""Week-ahead forecasts of daily voucher volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    explode,
    lit,
    map_from_arrays,
    pmod,
    try_divide,
    zeroifnull,
)

from offerlake.functions.clock import DAY, period_index
from offerlake.models.evaluation import write_metrics_report
from offerlake.sources.lake import read_table, replace_table, table_path
from offerlake.workspace import materialize, resolve_output_folder

_DAYS_PER_WEEK = 7
_HALF_LIFE_DAYS = 7


def forecast_week(history: DataFrame, start_day: int) -> DataFrame:
    """Return each store's ``forecast`` for seven days from ``start_day`` (days since the epoch).

    ``history`` holds ``vouchers`` per store and prior ``day``. A single store's series is too noisy
    to estimate weekly seasonality, so the forecast uses the mean all-store total for each weekday.
    That total is allocated by each store's exponentially weighted share, favouring recent days.
    """
    day = col("day")
    min_day, max_day = history.agg(F.min(day), F.max(day)).fillna(start_day - 1).first()
    weighted_vouchers = col("vouchers") * F.pow(0.5, (max_day - day) / _HALF_LIFE_DAYS)
    weekday_stats = (
        history.groupBy(pmod(day, _DAYS_PER_WEEK))
        .agg(F.sum("vouchers"), F.sum(weighted_vouchers))
        .collect()
    )
    weekday_totals = {weekday: vouchers for weekday, vouchers, _ in weekday_stats}

    def estimate_level(forecast_day: int) -> float:
        num_weeks = (forecast_day - min_day) // _DAYS_PER_WEEK
        if num_weeks == 0:
            return sum(weekday_totals.values()) / (start_day - min_day)
        return weekday_totals.get(forecast_day % _DAYS_PER_WEEK, 0) / num_weeks

    forecast_days = list(range(start_day, start_day + _DAYS_PER_WEEK))
    levels = map_from_arrays(
        lit(forecast_days), lit([estimate_level(d) for d in forecast_days])
    )
    share = try_divide(
        F.sum(weighted_vouchers), lit(sum(weight for *_, weight in weekday_stats))
    )
    return (
        history.groupBy("store_id")
        .agg(share.alias("share"))
        .select("store_id", "share", explode(levels).alias("day", "level"))
        .select("store_id", "day", (col("share") * col("level")).alias("forecast"))
    )


def forecast_store_vouchers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest each store's daily voucher forecast on the log's last week, using earlier days.

    The report compares the error with a seasonal naive baseline that repeats the previous week.
    """
    daily_counts = materialize(
        read_table(spark, data_dir, "log_voucher")
        .groupBy("store_id", period_index("created_at", DAY).alias("day"))
        .agg(count("*").alias("vouchers"))
    )
    start_day = (daily_counts.agg(F.max("day")).first()[0] or 0) - _DAYS_PER_WEEK + 1
    history = daily_counts.filter(
        (col("day") < start_day) & col("store_id").isNotNull()
    )
    lagged_counts = daily_counts.withColumn("day", col("day") + _DAYS_PER_WEEK)
    forecasts = (
        forecast_week(history, start_day)
        .join(daily_counts, ["store_id", "day"], "left")
        .join(
            lagged_counts.withColumnRenamed("vouchers", "before"),
            ["store_id", "day"],
            "left",
        )
        .select(
            "store_id",
            date_from_unix_date("day").alias("forecast_date"),
            zeroifnull("vouchers").alias("actual"),
            zeroifnull("before").alias("week_before"),
            "forecast",
        )
    )
    folder = resolve_output_folder(spark, output_dir)
    saved_forecasts = replace_table(forecasts, table_path(folder, "voucher_forecasts"))
    metrics = saved_forecasts.agg(
        F.sum(F.abs(col("forecast") - col("actual"))).alias("absolute_error"),
        F.sum(F.abs(col("week_before") - col("actual"))).alias("baseline_error"),
    )
    write_metrics_report(metrics, folder, "voucher_forecasts")
    return saved_forecasts

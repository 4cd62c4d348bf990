"""Domain rankings by voucher count."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    lead,
    lit,
    sequence,
    struct,
)

from offerlake.functions.clock import DAY, start_of_utc_day, utc_date
from offerlake.functions.demographics import age_decade
from offerlake.operators.joins import join_null_safe, join_skewed
from offerlake.operators.ranking import top_ranks
from offerlake.sources.lake import read_table, replace_dates, replace_table, table_path
from offerlake.workspace import materialize, resolve_output_folder

TOP_RANKS = 5
CATEGORY_DOMAIN_KEY = ("new_category", "domain")
COUNT_COLUMNS = {"new_category": "string", "domain": "string", "access_count": "bigint"}
RANKING_COLUMNS = {**COUNT_COLUMNS, "rank": "int"}


def compute_access_counts(log: DataFrame) -> DataFrame:
    """Count vouchers per category and domain, keeping groups with null keys."""
    return log.groupBy(*CATEGORY_DOMAIN_KEY).agg(count("*").alias("access_count"))


def rank_domains(counts: DataFrame, ranks: int = TOP_RANKS) -> DataFrame:
    """Return each category's top domains. Ties share a rank, so there may be more than ``ranks``."""
    return top_ranks(counts, ["new_category"], "access_count", ranks)


def top_domains(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    ranks: int = TOP_RANKS
) -> DataFrame:
    """Overwrite the output table with each category's top domains and their voucher share."""
    counts = materialize(
        compute_access_counts(read_table(spark, data_dir, "log_voucher"))
    )
    totals = counts.groupBy("new_category").agg(F.sum("access_count").alias("total"))
    ranking = join_null_safe(
        rank_domains(counts, ranks), totals, ["new_category"], "inner"
    ).select(*RANKING_COLUMNS, (col("access_count") / col("total")).alias("share"))
    return replace_table(
        ranking, table_path(resolve_output_folder(spark, output_dir), "top_domains")
    )


def domain_access_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the voucher count and rank of every category-domain pair, including the long tail.

    Ranks are derived from a histogram of counts to avoid sorting a whole category in one task.
    """
    counts = materialize(
        compute_access_counts(read_table(spark, data_dir, "log_voucher"))
    )
    # Use a struct as the join key so that rows with a null category still match.
    counts = counts.withColumn("tier", struct("new_category", "access_count"))
    cumulative_window = Window.partitionBy("tier.new_category").orderBy(
        desc("tier.access_count")
    )
    rank = F.sum("count").over(cumulative_window) - col("count") + 1
    tier_ranks = (
        counts.groupBy("tier").count().select("tier", rank.cast("int").alias("rank"))
    )
    return join_skewed(counts, tier_ranks, ["tier"], "inner", spread_by="domain").drop(
        "tier"
    )


def backfill_daily_top_domains(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    ranks: int = TOP_RANKS
) -> DataFrame:
    """Backfill the ranking that each daily run would have published, in one pass over the log.

    Cumulative counts never decrease, so a domain outside the top ranks of a day's active domains
    stays outside until its count increases. Only each day's top domains need to be forward-filled.
    """
    log = read_table(spark, data_dir, "log_voucher")
    group_keys = ["run_date", "new_category"]
    date_window = Window.partitionBy(*CATEGORY_DOMAIN_KEY).orderBy("run_date")
    daily_counts = log.groupBy(
        utc_date("created_at").alias("run_date"), *CATEGORY_DOMAIN_KEY
    ).count()
    running_totals = daily_counts.withColumns(
        {
            "access_count": F.sum("count").over(date_window),
            "last_date": date_sub(lead("run_date").over(date_window), 1),
        }
    )
    daily_top = materialize(
        top_ranks(running_totals, group_keys, "access_count", ranks)
    )

    final_date = lit(daily_top.agg(F.max("run_date")).first()[0]).cast("date")
    date_range = sequence("run_date", coalesce("last_date", final_date))
    candidates = daily_top.select(explode(date_range).alias("run_date"), *COUNT_COLUMNS)
    candidates = candidates.join(
        daily_top.select("run_date").distinct(), "run_date", "left_semi"
    )
    path = table_path(resolve_output_folder(spark, output_dir), "daily_top_domains")
    return replace_dates(
        top_ranks(candidates, group_keys, "access_count", ranks), path, "run_date"
    )


def top_domains_by_audience(
    spark: SparkSession, data_dir: str, *, ranks: int = TOP_RANKS
) -> DataFrame:
    """Return the top domains by voucher count for each province, gender and age decade."""
    audience_keys = ["province_id", "gender", "age_decade"]
    counts = (
        read_table(spark, data_dir, "log_voucher")
        .filter(col("domain").isNotNull())
        .withColumn("age_decade", age_decade("age"))
        .groupBy(*audience_keys, "domain")
        .agg(
            count("*").alias("vouchers"), count_distinct("msisdn").alias("subscribers")
        )
    )
    return top_ranks(counts, audience_keys, "vouchers", ranks)


def trending_domains(
    spark: SparkSession, data_dir: str, *, ranks: int = TOP_RANKS
) -> DataFrame:
    """Return each category's top domains by week-over-week voucher gain in the log's last week."""
    log = read_table(spark, data_dir, "log_voucher")
    last_date = log.agg(utc_date(F.max("created_at"))).first()[0] or date.today()

    def in_last_days(days: int) -> Column:
        return col("created_at") >= start_of_utc_day(last_date - (days - 1) * DAY)

    weekly_counts = (
        log.filter(in_last_days(14) & col("domain").isNotNull())
        .groupBy(*CATEGORY_DOMAIN_KEY)
        .agg(
            count_if(in_last_days(7)).alias("this_week"),
            count_if(~in_last_days(7)).alias("last_week"),
        )
        .withColumn("gain", col("this_week") - col("last_week"))
    )
    return top_ranks(
        weekly_counts.filter(col("gain") > 0), ["new_category"], "gain", ranks
    )

"""Domain recommendations for subscribers and lookalike audiences for stores.

Both use the ``top_unseen_items`` schema: ``owner`` is the entity receiving recommendations, and
``item`` is the entity being recommended.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from offerlake.functions.text import is_non_empty
from offerlake.models.evaluation import HOLD_OUT_FROM, write_metrics_report
from offerlake.operators.joins import join_skewed
from offerlake.operators.shortlists import top_unseen_items
from offerlake.plans.traffic import most_frequent_category
from offerlake.sources.lake import read_table, replace_table, table_path
from offerlake.workspace import materialize, resolve_output_folder

# Key of the list of all items. Category and segment keys are never empty, so it cannot collide.
_GLOBAL_LIST = ""
_OWNER_ITEM_KEY = ["owner", "item"]
_PRIOR_DOMAINS = 10
_AGE_BUCKET_YEARS = 5
_BACKGROUND_WEIGHT = 0.5


def recommend_domains(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    domains: int = 10,
    hold_out_from: datetime = HOLD_OUT_FROM,
) -> DataFrame:
    """Recommend the unvisited domains that each subscriber is most likely to visit.

    The model assumes a subscriber either picks one of their own categories and then a domain by its
    share of that category's visitors, or picks a domain by global popularity. The global weight
    decreases as their browsing history grows, and the score is the higher of the two probabilities.
    The report compares hits in the holdout period with a popularity-only baseline.
    """
    events = read_table(spark, data_dir, "dpi_events")
    events = events.filter(is_non_empty("msisdn") & is_non_empty("domain"))
    events = events.withColumnsRenamed({"msisdn": "owner", "domain": "item"})
    is_train = col("received_at") < hold_out_from
    seen = materialize(events.filter(is_train).select(*_OWNER_ITEM_KEY).distinct())
    item_lists = _build_popularity_lists(events.filter(is_train), seen)
    list_weights = _compute_list_weights(seen, item_lists)

    folder = resolve_output_folder(spark, output_dir)
    top_items = top_unseen_items(item_lists, list_weights, seen, domains).toDF(
        "msisdn", "position", "domain", "score"
    )
    recommendations = replace_table(top_items, table_path(folder, "recommendations"))

    is_global = col("list") == _GLOBAL_LIST
    baseline = top_unseen_items(
        item_lists.filter(is_global), list_weights.filter(is_global), seen, domains
    )
    predictions = baseline.select(*_OWNER_ITEM_KEY, lit(False).alias("learned")).union(
        recommendations.select("msisdn", "domain", lit(True))
    )
    metrics = predictions.join(
        events.filter(~is_train).select(*_OWNER_ITEM_KEY).distinct(),
        _OWNER_ITEM_KEY,
        "left_semi",
    ).agg(
        count_if("learned").alias("hits"),
        count_if(~col("learned")).alias("baseline_hits"),
    )
    write_metrics_report(metrics, folder, "recommendations")
    return recommendations


def lookalike_audiences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    size: int = 20,
    hold_out_from: datetime = HOLD_OUT_FROM,
) -> DataFrame:
    """For each store, return the non-recipients most similar to its voucher recipients.

    A segment is a category and age bucket pair. A candidate's score is the maximum, over segments,
    of their voucher count in the segment times the store's share of that segment's recipients.
    Candidates who share no segment with the store are ranked by overall activity. The report gives
    the audience's hit rate (the share who later received a voucher from the store) and the baseline
    rate across all candidates.
    """
    voucher_log = read_table(spark, data_dir, "log_voucher").dropna(
        subset=["msisdn", "store_id"]
    )
    voucher_log = voucher_log.withColumnsRenamed(
        {"store_id": "owner", "msisdn": "item"}
    )
    is_train = col("created_at") < hold_out_from
    segment_key = concat_ws(
        "|", lit("age"), floor(col("age") / _AGE_BUCKET_YEARS), "new_category"
    )
    history = materialize(
        voucher_log.filter(is_train)
        .select(
            *_OWNER_ITEM_KEY,
            explode(array(segment_key, lit(_GLOBAL_LIST))).alias("list"),
        )
        .groupBy(*_OWNER_ITEM_KEY, "list")
        .count()
    )
    is_global = col("list") == _GLOBAL_LIST
    seen = history.filter(is_global).select(*_OWNER_ITEM_KEY)
    item_lists = history.groupBy("list", "item").agg(F.sum("count").alias("value"))
    recipient_counts = materialize(history.groupBy("owner", "list").count())
    list_totals = recipient_counts.groupBy("list").agg(F.sum("count").alias("total"))
    weight = (
        col("count") / col("total") * when(is_global, _BACKGROUND_WEIGHT).otherwise(1)
    )
    list_weights = recipient_counts.join(list_totals, "list").select(
        "owner", "list", weight.alias("weight")
    )

    folder = resolve_output_folder(spark, output_dir)
    top_items = top_unseen_items(item_lists, list_weights, seen, size).toDF(
        "store_id", "position", "msisdn", "score"
    )
    audiences = replace_table(top_items, table_path(folder, "lookalike_audiences"))
    predictions = audiences.select("store_id", "msisdn").toDF(*_OWNER_ITEM_KEY)
    write_metrics_report(
        _compute_hit_rates(predictions, seen, voucher_log.filter(~is_train)),
        folder,
        "lookalike_audiences",
    )
    return audiences


def _build_popularity_lists(history: DataFrame, seen: DataFrame) -> DataFrame:
    """List each domain with its visitor count, both globally and under its most frequent category."""
    category_counts = history.groupBy("item", "new_category").count()
    top_categories = category_counts.groupBy("item").agg(
        most_frequent_category().alias("list")
    )
    visitor_counts = seen.groupBy("item").agg(count("*").alias("value"))
    list_keys = array_compact(array("list", lit(_GLOBAL_LIST)))
    return materialize(
        visitor_counts.join(top_categories, "item").withColumn(
            "list", explode(list_keys)
        )
    )


def _compute_list_weights(seen: DataFrame, item_lists: DataFrame) -> DataFrame:
    """Compute each subscriber's probability of choosing a list, divided by the list's total value."""
    seen_by_list = join_skewed(seen, item_lists, ["item"], "inner", spread_by="owner")
    seen_by_list = materialize(seen_by_list.groupBy("owner", "list").count())
    is_global = col("list") == _GLOBAL_LIST
    domain_counts = seen_by_list.filter(is_global).select(
        "owner", col("count").alias("breadth")
    )
    list_totals = item_lists.groupBy("list").agg(F.sum("value").alias("total"))
    effective_count = when(is_global, _PRIOR_DOMAINS).otherwise(col("count"))
    weight = effective_count / (col("breadth") + _PRIOR_DOMAINS) / col("total")
    with_totals = join_skewed(
        seen_by_list, list_totals, ["list"], "inner", spread_by="owner"
    ).join(domain_counts, "owner")
    return materialize(with_totals.select("owner", "list", weight.alias("weight")))


def _compute_hit_rates(
    predictions: DataFrame, seen: DataFrame, holdout: DataFrame
) -> DataFrame:
    positives = (
        holdout.select(*_OWNER_ITEM_KEY)
        .distinct()
        .join(seen, _OWNER_ITEM_KEY, "left_anti")
    )
    for join_key in _OWNER_ITEM_KEY:
        positives = positives.join(
            seen.select(join_key).distinct(), join_key, "left_semi"
        )
    positives = materialize(positives.withColumn("hit", lit(1)))
    candidate_count = seen.agg(
        count_distinct("owner") * count_distinct("item") - count("*")
    )
    baseline_rate = try_divide(lit(positives.count()), lit(candidate_count.first()[0]))
    return predictions.join(positives, _OWNER_ITEM_KEY, "left").agg(
        avg(zeroifnull("hit")).alias("hit_share"),
        baseline_rate.alias("baseline_hit_share"),
    )

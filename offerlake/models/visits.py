"""Predict the probability that a voucher recipient visits the store."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    log1p,
    nanvl,
    struct,
    when,
    zeroifnull,
)

from offerlake.functions.clock import HOUR, to_micros, micros_between
from offerlake.functions.geo import haversine_km
from offerlake.functions.text import is_non_empty
from offerlake.models.evaluation import (
    HOLD_OUT_FROM,
    area_under_roc,
    write_metrics_report,
)
from offerlake.operators.joins import broadcast_if_small
from offerlake.operators.sequences import with_preceding_aggregates
from offerlake.operators.spatial import Coverage, located, store_positions
from offerlake.plans.geography import (
    VISIT_RADIUS_KM,
    VISIT_WINDOW,
    detect_store_visits,
    with_minutes_to_visit,
)
from offerlake.sources.lake import read_table
from offerlake.targeting.rules import DOMAIN, LOCATION
from offerlake.workspace import materialize, resolve_output_folder

_RADIUS_FEATURES_KM = {
    "times_at_store": VISIT_RADIUS_KM,
    "times_close_by": 2.0,
    "times_in_town": 5.0,
}
_FEATURES = (
    *_RADIUS_FEATURES_KM,
    "activity",
    "recency",
    "closeness",
    "by_location",
    "by_domain",
)


def with_visit_features(
    vouchers: DataFrame, events: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Add features to each active campaign's vouchers, using only events received before them."""
    geo_events = located(events.filter(is_non_empty("msisdn")))
    geo_events = materialize(
        geo_events.select("event_id", "msisdn", "received_at", "lat", "lon")
    )
    stores = store_positions(campaigns)
    nearby_events = Coverage.of(stores, lit(max(_RADIUS_FEATURES_KM.values()))).join(
        geo_events
    )

    def join_as_of(
        df: DataFrame, history: DataFrame, keys: list[str], **aggregates
    ) -> DataFrame:
        timeline = df.unionByName(history, allowMissingColumns=True)
        timeline = timeline.withColumn("time", coalesce("created_at", "received_at"))
        aggregated = with_preceding_aggregates(
            timeline, keys, ["time", "event_id"], **aggregates
        )
        return aggregated.filter(isnull("event_id")).drop(
            "time", *history.drop(*keys).columns
        )

    enriched = join_as_of(
        vouchers.join(broadcast_if_small(stores), "store_id"),
        nearby_events.select(
            "msisdn", "store_id", "event_id", "received_at", "distance_km"
        ),
        ["msisdn", "store_id"],
        totals={
            name: (col("distance_km") <= km).cast("int")
            for name, km in _RADIUS_FEATURES_KM.items()
        },
    )
    is_event = col("event_id").isNotNull()
    enriched = join_as_of(
        materialize(enriched),
        geo_events,
        ["msisdn"],
        latest={"last_fix": when(is_event, struct("received_at", "lat", "lon"))},
        totals={"activity": is_event.cast("int")},
    )
    idle_hours = micros_between("last_fix.received_at", "created_at") / to_micros(HOUR)
    last_distance = haversine_km(
        "last_fix.lat", "last_fix.lon", "store_lat", "store_lon"
    )
    features = {
        **{name: log1p(name) for name in (*_RADIUS_FEATURES_KM, "activity")},
        "recency": 1 / (1 + idle_hours),
        "closeness": nanvl(1 / (1 + last_distance), lit(0.0)),
        "by_location": col("type_ad") == LOCATION,
        "by_domain": col("type_ad") == DOMAIN,
    }
    feature_cols = (
        zeroifnull(expr.cast("double")).alias(name) for name, expr in features.items()
    )
    return enriched.select(*vouchers.columns, *feature_cols)


def score_visits(features_df: DataFrame, model_dir: str) -> DataFrame:
    """Score the output of ``with_visit_features`` with a saved model, adding ``p_visit``."""
    return _score(PipelineModel.load(f"{model_dir}/visit_model"), features_df)


def predict_store_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    hold_out_from: datetime = HOLD_OUT_FROM,
) -> DataFrame:
    """Return each holdout voucher's probability of a store visit within a day, and its outcome.

    To prevent data leakage, the training set ends a day before ``hold_out_from`` and uses only
    events received before the holdout period.
    """
    folder = resolve_output_folder(spark, output_dir)
    events = read_table(spark, data_dir, "dpi_events")
    campaigns = read_table(spark, data_dir, "ads_config")
    voucher_log = read_table(spark, data_dir, "log_voucher").filter(
        is_non_empty("msisdn")
    )
    vouchers = voucher_log.select("id", "msisdn", "store_id", "type_ad", "created_at")
    features_df = materialize(with_visit_features(vouchers, events, campaigns))
    store_visits = materialize(detect_store_visits(events, campaigns))

    def with_visit_label(df: DataFrame, visits: DataFrame) -> DataFrame:
        outcomes = with_minutes_to_visit(df, visits)
        return materialize(outcomes.withColumn("visited", col("minutes").isNotNull()))

    created_at = col("created_at")
    visited = col("visited")
    train_df = with_visit_label(
        features_df.filter(created_at < hold_out_from - VISIT_WINDOW),
        store_visits.filter(col("received_at") < hold_out_from),
    )
    holdout_df = with_visit_label(
        features_df.filter(created_at >= hold_out_from), store_visits
    )
    if train_df.isEmpty():
        scored = holdout_df.withColumn("p_visit", lit(0.0))
    else:
        model = _fit(train_df.withColumn("label", visited.cast("double")))
        model.write().overwrite().save(f"{folder}/visit_model")
        scored = _score(model, holdout_df)

    metrics = holdout_df.agg(
        count("*").alias("vouchers"),
        count_if(visited).alias("visited"),
        lit(area_under_roc(scored, "p_visit", visited)).alias("area_under_roc"),
    )
    write_metrics_report(metrics, folder, "visit")
    return scored.select("id", "store_id", "visited", "p_visit")


def _fit(train_df: DataFrame) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    classifier = LogisticRegression(family="binomial", regParam=0.001, maxIter=20)
    return Pipeline(stages=[assembler, classifier]).fit(train_df)


def _score(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    probability = vector_to_array("probability")[1].alias("p_visit")
    return model.transform(features_df).select(*features_df.columns, probability)

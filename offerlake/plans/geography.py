"""Geospatial reports on store proximity, store visits and traffic hotspots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    struct,
    unix_micros,
    when,
)

from offerlake.functions.clock import DAY, to_micros, micros_between
from offerlake.functions.geo import is_valid_coordinate
from offerlake.functions.text import is_non_empty
from offerlake.operators.graphs import connected_components
from offerlake.operators.joins import broadcast_if_small, join_skewed
from offerlake.operators.sequences import with_preceding_aggregates
from offerlake.operators.spatial import Coverage, join_nearest, located, store_positions
from offerlake.sources.lake import read_table
from offerlake.targeting.eligibility import with_profile
from offerlake.targeting.rules import within_age_band
from offerlake.workspace import materialize

VISIT_RADIUS_KM = 0.5
VISIT_WINDOW = DAY

_CELLS_PER_ROW = 1 << 32


def nearest_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest store and its actual distance for each event with valid coordinates."""
    events = located(read_table(spark, data_dir, "dpi_events")).select(
        "event_id", "lat", "lon"
    )
    stores = store_positions(read_table(spark, data_dir, "ads_config"))
    nearest = join_nearest(
        events, stores.filter(is_valid_coordinate("store_lat", "store_lon"))
    )
    return nearest.select("event_id", "store_id", "distance_km")


def store_radius_reach(
    spark: SparkSession, data_dir: str, *, radii_km: Sequence[int] = (1, 2, 3, 4, 5)
) -> DataFrame:
    """Count the events and subscribers within each radius of a store and in its age band."""
    stores = store_positions(
        read_table(spark, data_dir, "ads_config"), "min_age", "max_age"
    )
    events = read_table(spark, data_dir, "dpi_events")
    events = located(with_profile(events, read_table(spark, data_dir, "crm_data")))
    coverage = Coverage.of(
        stores.filter(is_valid_coordinate("store_lat", "store_lon")), lit(max(radii_km))
    )
    radius_cols = {radius: f"within_{radius}" for radius in radii_km}
    per_subscriber = (
        coverage.join(events, within_age_band())
        .groupBy("store_id", "msisdn")
        .agg(
            *(
                count_if(col("distance_km") <= km).alias(c)
                for km, c in radius_cols.items()
            )
        )
    )
    by_radius = map_from_arrays(lit(list(radius_cols)), array(*radius_cols.values()))
    reach = (
        per_subscriber.select(
            "store_id", explode(by_radius).alias("radius_km", "events")
        )
        .groupBy("store_id", "radius_km")
        .agg(
            F.sum("events").alias("events"),
            count_if(col("events") > 0).alias("subscribers"),
        )
    )
    store_radii = stores.select(
        "store_id", explode(lit(list(radius_cols))).alias("radius_km")
    )
    return store_radii.join(reach, store_radii.columns, "left").fillna(
        0, ["events", "subscribers"]
    )


def detect_store_visits(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Join events that have an ``msisdn`` and a timestamp to each store within the visit radius."""
    valid_events = located(
        events.filter(is_non_empty("msisdn") & col("event_time").isNotNull())
    )
    visits = Coverage.of(store_positions(campaigns), lit(VISIT_RADIUS_KM)).join(
        valid_events
    )
    return visits.select("msisdn", "store_id", "event_id", "event_time", "received_at")


def filter_by_active_campaigns(log: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the vouchers whose store still has a campaign."""
    return log.join(
        broadcast_if_small(campaigns.select("store_id")), "store_id", "left_semi"
    )


def with_minutes_to_visit(vouchers: DataFrame, visits: DataFrame) -> DataFrame:
    """Add the ``minutes`` until the recipient's next visit to the store, or null if over a day.

    This is a forward as-of join: rows are sorted by descending time, so the last preceding visit is
    the next one chronologically. A visit at the voucher's exact time sorts after it and is ignored.
    """
    visit_times = visits.select(
        "msisdn",
        "store_id",
        col("event_id").alias("id"),
        col("event_time").alias("seen_at"),
    )
    timeline = vouchers.unionByName(visit_times, allowMissingColumns=True).withColumn(
        "countdown", -unix_micros(coalesce("seen_at", "created_at"))
    )
    with_next_visit = with_preceding_aggregates(
        timeline,
        ["msisdn", "store_id"],
        ["countdown", "seen_at", "id"],
        latest={"next_seen_at": col("seen_at")},
    )
    delay_micros = micros_between("created_at", "next_seen_at")
    minutes = when(delay_micros <= to_micros(VISIT_WINDOW), delay_micros / 60e6).alias(
        "minutes"
    )
    return with_next_visit.filter(col("seen_at").isNull()).select(
        *vouchers.columns, minutes
    )


def voucher_store_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vouchers followed by a visit within a day, with the mean delay, per store and rule."""
    campaigns = read_table(spark, data_dir, "ads_config")
    vouchers = filter_by_active_campaigns(
        read_table(spark, data_dir, "log_voucher"), campaigns
    )
    vouchers = vouchers.select("id", "msisdn", "store_id", "type_ad", "created_at")
    visits = materialize(
        detect_store_visits(read_table(spark, data_dir, "dpi_events"), campaigns)
    )
    return (
        with_minutes_to_visit(vouchers, visits)
        .groupBy("store_id", "type_ad")
        .agg(
            count("*").alias("vouchers"),
            count("minutes").alias("visited"),
            avg("minutes").alias("mean_minutes"),
        )
    )


def traffic_hotspots(
    spark: SparkSession, data_dir: str, *, cells_per_degree: int = 128
) -> DataFrame:
    """Cluster adjacent grid cells with above-average event counts into hotspots."""
    y, x = (
        floor(col(coord) * cells_per_degree).cast("int") for coord in ("lat", "lon")
    )
    cells = materialize(
        located(read_table(spark, data_dir, "dpi_events"))
        .groupBy(y.alias("cell_y"), x.alias("cell_x"))
        .agg(count("*").alias("events"))
    )
    cell_count, event_count = cells.agg(count("*"), F.sum("events")).first()
    mean_events = event_count // cell_count if cell_count else 0
    labelled = materialize(_with_hotspot(cells.filter(col("events") > mean_events)))
    first_cell = F.min(struct("cell_y", "cell_x"))
    hotspots = labelled.groupBy("hotspot").agg(
        first_cell["cell_y"].alias("hotspot_y"),
        first_cell["cell_x"].alias("hotspot_x"),
        count("*").alias("hotspot_cells"),
        F.sum("events").alias("hotspot_events"),
    )
    return join_skewed(
        labelled, hotspots, ["hotspot"], "inner", spread_by="cell_x"
    ).drop("hotspot")


def _with_hotspot(dense_cells: DataFrame) -> DataFrame:
    """Label cells by connected component, merging horizontal runs first to shrink the graph."""
    y, x = col("cell_y"), col("cell_x")
    # Gaps and islands: x minus the row number is constant within a run of adjacent cells.
    offset = x - row_number().over(Window.partitionBy(y).orderBy(x))
    runs = materialize(
        dense_cells.withColumn("node", y.cast("long") * _CELLS_PER_ROW + offset)
    )
    neighbours = runs.select(
        col("node").alias("source"),
        (y + 1).alias("cell_y"),
        explode(sequence(x - 1, x + 1)).alias("cell_x"),
    )
    edges = neighbours.join(runs, ["cell_y", "cell_x"]).select("source", "node")
    components = connected_components(edges.toDF("source", "target"))
    hotspot = coalesce("component", "node").alias("hotspot")
    return runs.join(components, "node", "left").select(*dense_cells.columns, hotspot)

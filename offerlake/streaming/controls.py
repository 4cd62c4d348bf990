"""Delivery controls: event deduplication, voucher frequency capping and geofence entry detection.

Each decision depends on earlier rows with the same key, so the input must be in arrival order.
The jobs avoid per-key Python state functions, which would send every row for a hot key (a shared
phone line) through a single task.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    collect_list,
    desc,
    element_at,
    explode,
    inline,
    isnull,
    lit,
    min_by,
    nullif,
    sort_array,
    struct,
    try_element_at,
    unix_micros,
    when,
)

from offerlake.functions.clock import DAY, HOUR, to_micros, micros_between
from offerlake.functions.geo import haversine_km
from offerlake.functions.text import is_non_empty
from offerlake.operators.graphs import follow_chains
from offerlake.operators.joins import HotKeys
from offerlake.operators.ranking import first_row_per_key
from offerlake.operators.sequences import with_preceding_aggregates
from offerlake.operators.spatial import Coverage, located, store_positions
from offerlake.plans.events import EVENT_CONTENT
from offerlake.schemas import TABLES
from offerlake.sources.lake import read_table
from offerlake.streaming.gate import MAX_ARRIVAL_DELAY, ValidatedStreamJob
from offerlake.streaming.job import (
    DEFAULT_INCREMENTS,
    StreamJob,
    batch_time,
    format_duration,
)
from offerlake.workspace import materialize

_RECIPIENT_KEY = ("msisdn", "store_id")
_VOUCHER_COLUMNS = {"id": "bigint", "msisdn": "string", "store_id": "bigint"}
_POSITION_COLUMNS = {
    "event_id": "bigint",
    "msisdn": "string",
    "received_at": "timestamp",
    "lat": "double",
    "lon": "double",
}
_ENTRY_COLUMNS = {
    "event_id": "bigint",
    "store_id": "bigint",
    "msisdn": "string",
    "received_at": "timestamp",
    "distance_km": "double",
}


class EventDeduplicator(ValidatedStreamJob):
    """Drops an event if a duplicate, emitted or not, arrived at most ``pause`` earlier.

    Duplicates are aggregated in windows of ``2 * pause`` that slide by ``pause``. Only the first
    occurrence in a window's second half can be emitted, provided no occurrence in the first half
    is within ``pause`` of it. The watermark evicts a window's state once no more events can fall
    into it.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        disorder: timedelta = MAX_ARRIVAL_DELAY,
        pause: timedelta = HOUR,
    ):
        super().__init__(spark, output_dir, disorder)
        self.pause = pause
        self.passed = self.table("dpi_events", TABLES["dpi_events"])

    def transform(self, stream: DataFrame) -> DataFrame:
        window = F.window(
            "received_at", format_duration(2 * self.pause), format_duration(self.pause)
        )
        # Without event_time, a resend looks like a new event, so group by event_id to keep both.
        fallback_key = when(F.col("event_time").isNull(), F.col("event_id")).alias(
            "own_id"
        )
        in_second_half = micros_between("window.start", "received_at") >= to_micros(
            self.pause
        )
        arrival = struct("received_at", "event_id", "batch_time")
        gap_micros = micros_between("previous", "first.received_at")
        return (
            stream.withWatermark("received_at", format_duration(self.disorder))
            .select("*", window, fallback_key, batch_time().alias("batch_time"))
            .groupBy(*EVENT_CONTENT, "own_id", "window")
            .agg(
                F.min(when(in_second_half, arrival)).alias("first"),
                F.max(when(~in_second_half, F.col("received_at"))).alias("previous"),
            )
            .filter(F.col("first.batch_time") == batch_time())
            .filter(F.col("previous").isNull() | (gap_micros > to_micros(self.pause)))
            .select(*EVENT_CONTENT, "first.event_id", "first.received_at")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if not self.passed.write_once(batch, batch_id):
            # Force evaluation: the state store only advances when the batch is computed.
            batch.write.format("noop").mode("append").save()

    def read(self) -> DataFrame:
        return self.passed.history().drop("batch_id")


class FrequencyCap(StreamJob):
    """Keeps voucher deliveries at least ``wait`` apart for each subscriber and store.

    State is stored as a table of the deliveries that can still block a voucher.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str | None = None, wait: timedelta = DAY
    ):
        if wait <= timedelta(0):
            raise ValueError(f"The wait between vouchers must be positive, not {wait}.")
        super().__init__(spark, output_dir)
        self.wait = wait
        decision_columns = {"delivered": "boolean", "blocked_by": "bigint"}
        self.decisions = self.table(
            "decisions", {**_VOUCHER_COLUMNS, **decision_columns}
        )
        self.blocking = self.state(
            "blocking", {**_VOUCHER_COLUMNS, "created_at": "timestamp"}
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        incoming = batch.select(*self.blocking.columns)
        hot_keys = HotKeys.of(incoming, _RECIPIENT_KEY)
        vouchers = incoming.dropna().unionByName(self.blocking.left_by(batch_id - 1))
        deliveries = materialize(
            self._deliveries(
                self._thinned(vouchers, hot_keys) if hot_keys else vouchers
            )
        )

        sort_key = struct("created_at", "id")
        deliveries_so_far = F.filter(
            "deliveries", lambda delivery: delivery <= sort_key
        )
        blocked_by = nullif(
            try_element_at(deliveries_so_far, lit(-1))["id"], F.col("id")
        )
        decisions = hot_keys.join(incoming, deliveries, "left", "id").withColumn(
            "blocked_by", blocked_by
        )
        self.decisions.write(
            decisions.withColumn("delivered", isnull("blocked_by")), batch_id
        )

        last_deliveries = deliveries.select(
            *_RECIPIENT_KEY, inline(F.slice("deliveries", -1, 1))
        )
        max_created_at = last_deliveries.agg(F.max("created_at")).scalar()
        self.blocking.save(
            last_deliveries.filter(~self._has_waited("created_at", max_created_at)),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.decisions.history().drop("batch_id")

    def _has_waited(self, start: Column | str, end: Column | str) -> Column:
        return micros_between(start, end) >= to_micros(self.wait)

    def _deliveries(self, vouchers: DataFrame) -> DataFrame:
        """Return an array of delivered vouchers per recipient, spaced at least ``wait`` apart."""

        def append_if_eligible(acc: Column, voucher: Column) -> Column:
            is_eligible = self._has_waited(
                element_at(acc, -1)["created_at"], voucher["created_at"]
            )
            return when(is_eligible, array_append(acc, voucher)).otherwise(acc)

        sorted_vouchers = sort_array(collect_list(struct("created_at", "id")))
        by_recipient = vouchers.groupBy(*_RECIPIENT_KEY).agg(
            sorted_vouchers.alias("queue")
        )
        deliveries = aggregate("queue", F.slice("queue", 1, 1), append_if_eligible)
        return by_recipient.select(*_RECIPIENT_KEY, deliveries.alias("deliveries"))

    def _thinned(self, vouchers: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Pre-filter hot keys to their delivered vouchers to avoid collecting all of their rows.

        Each voucher is linked to the first one eligible after it. Following these edges from a
        recipient's first voucher yields the deliveries.
        """
        hot_groups = vouchers.filter(hot_keys.holds()).groupBy(
            *_RECIPIENT_KEY, "created_at"
        )
        candidates = materialize(hot_groups.agg(F.min("id").alias("id")))
        offset = F.col("waited")
        timeline = candidates.withColumn(
            "waited", explode(lit([0, to_micros(self.wait)]))
        )
        timeline = timeline.withColumn("countdown", -unix_micros("created_at") - offset)
        next_eligible = {"due": when(offset == 0, F.col("id"))}
        linked = with_preceding_aggregates(
            timeline,
            _RECIPIENT_KEY,
            ["countdown", "waited"],
            latest=next_eligible,
            hot=hot_keys,
        )
        edges = (
            linked.filter(offset > 0)
            .select("id", "due")
            .toDF("source", "target")
            .dropna()
        )
        roots = candidates.groupBy(*_RECIPIENT_KEY).agg(
            min_by("id", "created_at").alias("node")
        )
        delivered_ids = follow_chains(edges, roots.select("node")).toDF("id")
        return vouchers.filter(~hot_keys.holds()).unionByName(
            candidates.join(delivered_ids, "id", "left_semi")
        )


class GeofenceEntries(StreamJob):
    """Emits events inside a store's radius unless the subscriber's previous event was also inside.

    Radii are great-circle distances in kilometres. State is stored as a table of the subscribers
    last seen inside a geofence.
    """

    def __init__(
        self, spark: SparkSession, campaigns: DataFrame, output_dir: str | None = None
    ):
        super().__init__(spark, output_dir)
        stores = store_positions(campaigns, "target_radius")
        self.fences = Coverage.of(stores, F.col("target_radius")).frozen()
        self.entries = self.table("entries", _ENTRY_COLUMNS)
        self.inside = self.state("inside", _POSITION_COLUMNS)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        incoming = located(batch.filter(is_non_empty("msisdn"))).select(
            *_POSITION_COLUMNS
        )
        prev_state = self.inside.left_by(batch_id - 1).withColumn("is_new", lit(False))
        positions = materialize(
            incoming.withColumn("is_new", lit(True)).unionByName(prev_state)
        )

        order_by = ["received_at", "event_id"]
        movements = with_preceding_aggregates(
            positions, ["msisdn"], order_by, latest={"before": struct("lat", "lon")}
        )
        prev_distance_km = haversine_km(
            "before.lat", "before.lon", "store_lat", "store_lon"
        )
        was_outside = F.col("before").isNull() | (
            prev_distance_km > F.col("target_radius")
        )
        self.entries.write(
            self.fences.join(movements.filter("is_new")).filter(was_outside), batch_id
        )

        last_positions = first_row_per_key(
            positions, ["msisdn"], [desc(col) for col in order_by]
        )
        self.inside.save(
            self.fences.join(last_positions).select(*_POSITION_COLUMNS).distinct(),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.entries.history().drop("batch_id")


def stream_drop_resent_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    increments: int = DEFAULT_INCREMENTS,
) -> DataFrame:
    """Replay events, dropping duplicates a probe resent within an hour of the last occurrence."""
    events = read_table(spark, data_dir, "dpi_events")
    deduplicated = EventDeduplicator(spark, output_dir).replay(
        events, "received_at", increments
    )
    return deduplicated.select(
        "event_id", "msisdn", "domain", "event_time", "received_at"
    )


def stream_frequency_cap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    increments: int = DEFAULT_INCREMENTS,
) -> DataFrame:
    """Mark vouchers as delivered or blocked, allowing one per subscriber and store in 24 hours."""
    voucher_log = read_table(spark, data_dir, "log_voucher")
    return FrequencyCap(spark, output_dir).replay(voucher_log, "created_at", increments)


def stream_geofence_entries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    increments: int = DEFAULT_INCREMENTS,
) -> DataFrame:
    """Replay events and emit a row each time a subscriber enters a store's geofence."""
    job = GeofenceEntries(spark, read_table(spark, data_dir, "ads_config"), output_dir)
    return job.replay(
        read_table(spark, data_dir, "dpi_events"), "received_at", increments
    )

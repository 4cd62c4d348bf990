"""Streaming aggregations of browsing activity, in event time.

An event is on time if its event time is within two hours of its arrival time, in either direction.
Other events go to a side table. Checking this per row instead of relying on the watermark makes the
results independent of micro-batch boundaries, and prevents a single probe with a skewed clock from
advancing the watermark.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    when,
    window,
)

from offerlake.functions.clock import HOUR, to_micros, micros_between
from offerlake.functions.text import blank_to_null, is_non_empty
from offerlake.operators.sessions import (
    SESSION_GAP,
    as_spans,
    span_merge_aggregates,
    number_sessions,
)
from offerlake.sources.lake import read_table
from offerlake.streaming.gate import MAX_ARRIVAL_DELAY, ValidatedStreamJob
from offerlake.streaming.job import DEFAULT_INCREMENTS, batch_time, format_duration
from offerlake.workspace import materialize

CLOCK_SKEW_TOLERANCE = timedelta(hours=2)
WINDOW_SLIDE = timedelta(minutes=15)

_WINDOW_COLUMNS = {
    "window_start": "timestamp",
    "new_category": "string",
    "events": "bigint",
    "new_subscribers": "bigint",
}
_SESSION_COLUMNS = {
    "msisdn": "string",
    "session_start": "timestamp",
    "session_end": "timestamp",
    "events": "bigint",
}


class OnTimeEventJob(ValidatedStreamJob):
    """A streaming job that processes only on-time events."""

    def fault(self) -> Column:
        clock_skew = F.abs(micros_between("event_time", "received_at"))
        reason = when(isnull("event_time"), "missing_event_time")
        return reason.when(clock_skew > to_micros(CLOCK_SKEW_TOLERANCE), "not_on_time")


class TrafficWindows(OnTimeEventJob):
    """Counts events and exact distinct subscribers per category in sliding windows.

    Windows last one hour and slide every 15 minutes. The state has one row per window, category and
    subscriber, plus a row with a null subscriber for the total. Each micro-batch writes the totals
    it updated and the number of new subscribers in each.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        disorder: timedelta = MAX_ARRIVAL_DELAY,
    ):
        super().__init__(spark, output_dir, disorder)
        self.windows = self.table("traffic_windows", _WINDOW_COLUMNS)

    def transform(self, stream: DataFrame) -> DataFrame:
        # One valid event may be ahead by the full skew tolerance and the next behind by as much.
        watermark_delay = 2 * CLOCK_SKEW_TOLERANCE + self.disorder
        total_and_subscriber_keys = array_distinct(
            array(lit(None), blank_to_null("msisdn"))
        )
        return (
            stream.withWatermark("event_time", format_duration(watermark_delay))
            .withColumn("msisdn", explode(total_and_subscriber_keys))
            .withColumn("batch_time", batch_time())
            .groupBy(
                window(
                    "event_time", format_duration(HOUR), format_duration(WINDOW_SLIDE)
                ),
                blank_to_null("new_category").alias("new_category"),
                "msisdn",
            )
            .agg(count("*").alias("events"), F.min("batch_time").alias("first_batch"))
            .withColumn("is_new", col("first_batch") == batch_time())
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        updates = batch.groupBy(
            col("window.start").alias("window_start"), "new_category"
        ).agg(
            F.max("events").alias("events"),
            count_if(col("is_new") & col("msisdn").isNotNull()).alias(
                "new_subscribers"
            ),
        )
        self.windows.write(updates, batch_id)

    def read(self) -> DataFrame:
        return (
            self.windows.history()
            .groupBy("window_start", "new_category")
            .agg(
                F.max("events").alias("events"),
                F.sum("new_subscribers").alias("subscribers"),
            )
        )


class LiveSessions(OnTimeEventJob):
    """Maintains browsing sessions, including open ones that late events may extend or merge.

    Spark's session windows emit a session only after it closes. This job instead merges each
    micro-batch with the previous batch's open sessions, and closes those that no future event can
    extend.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        disorder: timedelta = MAX_ARRIVAL_DELAY,
    ):
        super().__init__(spark, output_dir, disorder)
        self.closed = self.table("closed_sessions", _SESSION_COLUMNS)
        self.open = self.state("open_sessions", {**_SESSION_COLUMNS, "batch_id": "int"})

    def fault(self) -> Column:
        return super().fault().when(~is_non_empty("msisdn"), "missing_msisdn")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        open_sessions = self.open.left_by(batch_id - 1).drop("batch_id")
        spans = as_spans(batch).select(*_SESSION_COLUMNS).unionByName(open_sessions)
        sessions = (
            number_sessions(spans)
            .groupBy("msisdn", "session_no")
            .agg(*span_merge_aggregates())
        )
        idle_micros = micros_between(
            "session_end", batch.agg(F.max("received_at")).scalar()
        )
        is_open = idle_micros <= to_micros(
            SESSION_GAP + CLOCK_SKEW_TOLERANCE + self.disorder
        )
        sessions = materialize(
            sessions.withColumn("is_open", coalesce(is_open, lit(True)))
        )
        self.closed.write(sessions.filter(~col("is_open")), batch_id)
        self.open.save(
            sessions.filter("is_open").withColumn("batch_id", lit(batch_id)), batch_id
        )

    def read(self) -> DataFrame:
        # The latest event's session is always open, so the state has the last completed batch ID.
        state = self.open.left_by(0).union(self.open.left_by(1))
        latest_batch_id = state.agg(F.max("batch_id")).first()[0] or 0
        closed_sessions = self.closed.history().filter(
            col("batch_id") <= latest_batch_id
        )
        return closed_sessions.union(self.open.left_by(latest_batch_id)).drop(
            "batch_id"
        )


def stream_traffic_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    increments: int = DEFAULT_INCREMENTS,
) -> DataFrame:
    """Aggregate traffic per category in sliding one-hour windows, excluding very late events."""
    events = read_table(spark, data_dir, "dpi_events")
    return TrafficWindows(spark, output_dir).replay(events, "received_at", increments)


def stream_browsing_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    increments: int = DEFAULT_INCREMENTS,
) -> DataFrame:
    """Sessionize the browsing stream, allowing late events to extend or merge sessions."""
    events = read_table(spark, data_dir, "dpi_events")
    return LiveSessions(spark, output_dir).replay(events, "received_at", increments)

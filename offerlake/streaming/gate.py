"""Quarantine invalid and late events upstream of a job so that its watermark never drops rows."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from offerlake.functions.clock import to_micros
from offerlake.schemas import TABLES
from offerlake.sources.lake import stream_parquet
from offerlake.streaming.job import StreamJob

# Default tolerance for events that a source delivers out of arrival order.
MAX_ARRIVAL_DELAY = timedelta(minutes=10)

_EVENT_COLUMNS = TABLES["dpi_events"]


class EventValidator(StreamJob):
    """Routes valid events to ``admitted`` and the rest to a quarantine table with a ``reason``.

    An event is out of order if its ``received_at`` is more than ``disorder`` behind the latest one
    admitted in an earlier micro-batch. Each batch is scanned once, or twice if it has rejects.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        disorder: timedelta,
        reason_fn: Callable[[], Column],
    ):
        super().__init__(spark, folder)
        self.disorder = disorder
        self.fault = reason_fn
        self.admitted = self.table("admitted", _EVENT_COLUMNS)
        self.refused = self.table("dpi_events", {**_EVENT_COLUMNS, "reason": "string"})
        self.newest = self.state("newest", {"received_at": "timestamp"})
        self.admitted.create()

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        arrival = unix_micros("received_at")
        prev_state = self.newest.left_by(batch_id - 1).select(arrival).first()
        prev_max_arrival = lit(prev_state[0] if prev_state else None).cast("bigint")
        late_reason = when(
            prev_max_arrival - arrival > to_micros(self.disorder), "out_of_order"
        )
        with_reason = batch.withColumn("reason", coalesce(self.fault(), late_reason))
        is_valid = isnull("reason")

        aggs = count("reason").alias("refused"), F.max(when(is_valid, arrival)).alias(
            "newest"
        )
        observation = Observation()
        written = self.admitted.write_once(
            with_reason.observe(observation, *aggs).filter(is_valid), batch_id
        )
        # A retried batch skips the write and yields no observed metrics, so compute them directly.
        metrics = observation.get if written else with_reason.agg(*aggs).first()
        if metrics["refused"]:
            self.refused.write(with_reason.filter(~is_valid), batch_id)

        max_received_at = timestamp_micros(
            greatest(prev_max_arrival, lit(metrics["newest"]))
        )
        single_row = self.spark.range(1, numPartitions=1)
        self.newest.save(
            single_row.withColumn("received_at", max_received_at), batch_id
        )

    def read(self) -> DataFrame:
        return self.refused.history().drop("batch_id")


class ValidatedStreamJob(StreamJob):
    """A job that processes only valid events. ``set_aside.read()`` returns the quarantined ones."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        disorder: timedelta = MAX_ARRIVAL_DELAY,
    ):
        super().__init__(spark, output_dir)
        self.disorder = disorder
        self.set_aside = EventValidator(
            spark, f"{self.folder}/set_aside", disorder, self.fault
        )

    def fault(self) -> Column:
        """Return an event's rejection reason, independent of arrival order, or null if valid."""
        return lit(None)

    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        if interval:
            validator_queries = self.set_aside.start(stream, interval)
        else:
            validator_queries = []
            self.set_aside.run(stream)
        valid_events = stream_parquet(
            self.spark, self.set_aside.admitted.path, _EVENT_COLUMNS
        )
        return [*super().start(valid_events, interval), *validator_queries]

"""Sessionize each subscriber's events.

Time is bucketed into periods as long as the session gap. Events in the same period always belong
to the same session, so they are pre-aggregated. The window functions then process at most one row
per subscriber and period, however many events a shared line has.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from offerlake.functions.clock import to_micros, micros_between, period_index

SESSION_GAP = timedelta(minutes=30)


def as_spans(events: DataFrame) -> DataFrame:
    """Convert each event to a span with ``session_start``, ``session_end`` and ``events``."""
    event_time = col("event_time")
    return events.withColumns(
        {
            "session_start": event_time,
            "session_end": event_time,
            "events": lit(1).cast("bigint"),
        }
    )


def period() -> Column:
    """Return the index of the period in which a span starts."""
    return period_index("session_start", SESSION_GAP).alias("period")


def span_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge spans into one."""
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
    ]


def number_sessions(spans: DataFrame) -> DataFrame:
    """Merge spans per subscriber and ``period``, and assign each a 1-based ``session_no``."""
    window = Window.partitionBy("msisdn").orderBy("period")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = micros_between(previous_end, "session_start") <= to_micros(
        SESSION_GAP
    )
    return (
        spans.groupBy("msisdn", period())
        .agg(*span_merge_aggregates())
        .withColumn("session_no", when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("session_no").over(window))
    )

"""Run the controls, dashboards and monitors against a continuously growing table."""

from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from offerlake.schemas import TABLES
from offerlake.sources.lake import read_table, stream_parquet, table_path
from offerlake.streaming.controls import (
    FrequencyCap,
    GeofenceEntries,
    EventDeduplicator,
)
from offerlake.streaming.dashboards import HourlyVouchers, LiveTopDomains
from offerlake.streaming.gate import MAX_ARRIVAL_DELAY
from offerlake.streaming.job import StreamJob
from offerlake.streaming.monitors import LiveSessions, TrafficWindows


def follow_events(
    spark: SparkSession,
    view: Literal["resends", "geofences", "windows", "sessions"],
    data_dir: str,
    output_dir: str,
    *,
    interval: str | None = None,
    disorder: timedelta = MAX_ARRIVAL_DELAY,
) -> DataFrame:
    """Incrementally update a view of ``dpi_events`` every ``interval``, or once if unset.

    The geofences view processes events as they arrive. The other views quarantine events that are
    more than ``disorder`` (in minutes on the command line) out of arrival order and record a reason.
    """
    if view == "geofences":
        job = GeofenceEntries(
            spark, read_table(spark, data_dir, "ads_config"), output_dir
        )
    else:
        job_classes = {
            "resends": EventDeduplicator,
            "windows": TrafficWindows,
            "sessions": LiveSessions,
        }
        job = job_classes[view](spark, output_dir, disorder)
    return _run_live_stream(job, data_dir, "dpi_events", interval)


def follow_vouchers(
    spark: SparkSession,
    view: Literal["cap", "hourly", "ranking"],
    data_dir: str,
    output_dir: str,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update a view of ``log_voucher`` every ``interval``, or once if unset."""
    job_classes = {
        "cap": FrequencyCap,
        "hourly": HourlyVouchers,
        "ranking": LiveTopDomains,
    }
    return _run_live_stream(
        job_classes[view](spark, output_dir), data_dir, "log_voucher", interval
    )


def _run_live_stream(
    job: StreamJob, data_dir: str, table: str, interval: str | None
) -> DataFrame:
    job.run(
        stream_parquet(job.spark, table_path(data_dir, table), TABLES[table]), interval
    )
    return job.read()

"""Subscriber profile upserts and point-in-time event enrichment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, struct, when

from offerlake.operators.sequences import with_preceding_aggregates
from offerlake.schemas import TABLES
from offerlake.sources.keyed_table import KeyedTable, deliveries
from offerlake.sources.lake import copy_tables, read_table, table_path
from offerlake.sources.tables import open_tables
from offerlake.workspace import resolve_output_folder


class ProfileTable:
    """Merge-on-read profiles in ``folder``: the ``crm_data`` base plus a keyed table of updates.

    Updates never rewrite the large base table, and reads do not re-aggregate it. If ``dimensions``
    (a JDBC URL or another folder) is set, ``crm_data`` is read from there.
    """

    def __init__(self, spark: SparkSession, folder: str, dimensions: str | None = None):
        self._tables = open_tables(spark, dimensions or folder)
        columns = {**TABLES["crm_data"], "update_id": "bigint"}
        path = table_path(folder, "crm_edits")
        self.edits = KeyedTable(spark, path, columns, "batch_no", ["msisdn"])

    def apply(self, updates: DataFrame, batch_no: int) -> None:
        """Upsert each subscriber's latest update, replacing the whole profile, nulls included."""
        self.edits.upsert(
            updates, batch_no, prefer=[desc("updated_at"), desc("update_id")]
        )

    def compact_edits(self, batch_no: int) -> None:
        """Compact the current updates into one new batch so that reads skip earlier batches."""
        self.edits.overwrite(self.edits.read_as_of(batch_no - 1), batch_no)

    def read(self, msisdns: DataFrame | None = None) -> DataFrame:
        """Return the current profiles, optionally filtered to ``msisdns``.

        ``update_id`` and ``batch_no`` are null if a profile was never updated.
        """
        updated = self.edits.read_snapshot(msisdns)
        base = self._tables.read("crm_data")
        if msisdns is not None:
            base = base.join(msisdns, "msisdn", "left_semi")
        unchanged = base.join(updated, "msisdn", "left_anti")
        return updated.unionByName(unchanged, allowMissingColumns=True)


def upsert_crm_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the CRM update batches, in order, into a stored copy of the profile table."""
    folder = resolve_output_folder(spark, output_dir)
    copy_tables(spark, data_dir, folder, "crm_data")
    profiles = ProfileTable(spark, folder)
    for batch_no, updates in deliveries(
        read_table(spark, data_dir, "crm_updates"), "batch_no"
    ):
        profiles.apply(updates, batch_no)
    return profiles.read()


def enrich_events_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with the profile that was valid at event time (an as-of join).

    Profiles, updates and events are unioned into one timeline per subscriber. Nulls sort first, so
    the base profile precedes all other rows, and updates precede events with the same timestamp.
    """
    event_time = coalesce("event_time", "received_at").alias("time")
    events = read_table(spark, data_dir, "dpi_events").select(
        "msisdn", event_time, "event_id"
    )
    base = read_table(spark, data_dir, "crm_data").select("msisdn", "age", "gender")
    updates = read_table(spark, data_dir, "crm_updates").select(
        *base.columns, "update_id", col("updated_at").alias("time")
    )
    timeline = (
        events.filter(col("msisdn").isNotNull())
        .unionByName(updates.distinct(), allowMissingColumns=True)
        .unionByName(base, allowMissingColumns=True)
    )
    is_event = col("event_id").isNotNull()
    profile = when(~is_event, struct("age", "gender", "update_id"))
    order_by = ["time", "event_id", "update_id"]
    return (
        with_preceding_aggregates(
            timeline, ["msisdn"], order_by, latest={"profile": profile}
        )
        .filter(is_event & col("profile").isNotNull())
        .select("event_id", "msisdn", "profile.*")
    )

"""Streaming service that issues vouchers for incoming events."""

import hashlib
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, isnotnull, lit, when

from offerlake.operators.costly import repartition_small_scan
from offerlake.operators.joins import HotKeys, fits_broadcast, estimate_row_bytes
from offerlake.plans.events import parse_messages
from offerlake.plans.profiles import ProfileTable
from offerlake.schemas import EVENT_FIELDS
from offerlake.sources.database import Database
from offerlake.sources.lake import copy_tables, read_table, resolve_uri
from offerlake.sources.topics import open_topic
from offerlake.sources.voucher_log import LOG_COLUMNS, LOG_TABLE, VoucherLog
from offerlake.streaming.job import DEFAULT_INCREMENTS, TableReplaySource, StreamJob
from offerlake.targeting.eligibility import split_by_position, with_profile
from offerlake.targeting.inputs import read_rulebook
from offerlake.targeting.rules import (
    SERVICE_DISTANCE_DIVISOR,
    Rulebook,
    to_voucher_records,
)
from offerlake.workspace import materialize, resolve_output_folder

DEFAULT_CUTOFF_TIME = datetime(2024, 1, 16, tzinfo=UTC)
MAX_MESSAGES_PER_BATCH = 100_000_000

# Columns the service writes in addition to the voucher log schema.
_LINEAGE_COLUMNS = {"message_id": "bigint", "run_no": "int"}
_QUARANTINE_COLUMNS = {
    "event_id": "bigint",
    "received_at": "timestamp",
    **dict.fromkeys(["payload", *EVENT_FIELDS, "reason"], "string"),
}


class VoucherService(StreamJob):
    """Writes the voucher log from a stream of JSON messages or parsed events.

    Campaigns are snapshotted at startup, while profiles are reloaded for every micro-batch. Invalid
    records go to ``quarantine`` with a reason and do not stop the stream. If ``mirror`` is set,
    vouchers are also appended to that database's ``log_voucher`` table.

    The log is stored in ``log_dir`` (default: the job's folder) and may contain vouchers from other
    writers. A voucher uses its message ID unless one of those vouchers already has that ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        rules: Rulebook,
        profiles: ProfileTable,
        output_dir: str | None = None,
        run_no: int = 1,
        mirror: Database | None = None,
        log_dir: str | None = None,
    ):
        super().__init__(spark, output_dir)
        self.rules = rules.frozen()
        self.profiles = profiles
        self.run_no = run_no
        self.mirror = mirror
        self.log = VoucherLog(spark, log_dir or self.folder)
        self.quarantine = self.table("quarantine", _QUARANTINE_COLUMNS)
        # Batches are staged here. Each folder is kept so a retry can detect the earlier write.
        self._outbox = self.table("outbox", LOG_COLUMNS | _LINEAGE_COLUMNS)
        self._name = f"service-{hashlib.sha1(resolve_uri(spark, self.folder).encode()).hexdigest()[:12]}"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        eligible, rejected = self._screened(materialize(_parse_events(batch)))
        self.quarantine.write(rejected, batch_id)
        vouchers = to_voucher_records(self.rules.award(eligible))
        lineage_columns = {"message_id": col("id"), "run_no": lit(self.run_no)}
        self._log_once(vouchers.withColumns(lineage_columns), batch_id)

    def read(self) -> DataFrame:
        return self.log.read()

    def read_with_origin(self) -> DataFrame:
        """Return the vouchers logged by the service, with their ``message_id`` and ``run_no``."""
        return self.log.read(**_LINEAGE_COLUMNS).filter(isnotnull("message_id"))

    def _screened(self, events: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the eligible events joined to their profiles, and the rows to quarantine.

        For a small batch, profiles are first filtered to its subscribers to avoid shuffling the rest.
        """
        msisdns = events.select("msisdn")
        if fits_broadcast(
            self.spark, msisdns.agg(F.sum(estimate_row_bytes(msisdns))).first()[0] or 0
        ):
            hot_keys = HotKeys.none(events, ["msisdn"])
            profiles = self.profiles.read(broadcast(msisdns))
        else:
            hot_keys, profiles = HotKeys.of(events, ["msisdn"]), self.profiles.read()
        splits = split_by_position(events.filter("is_event"))
        eligible, bad_position = (with_profile(df, profiles, hot_keys) for df in splits)
        bad_json = events.filter(~col("is_event")).withColumn("reason", lit("bad_json"))
        return eligible, bad_json.unionByName(bad_position.drop("age", "gender"))

    def _log_once(self, vouchers: DataFrame, batch_id: int) -> None:
        other_vouchers = self.log.written_by_others(self._name)
        if other_vouchers is not None:
            vouchers = self.log.with_free_ids(vouchers, other_vouchers)
        is_new_batch = self._outbox.write_once(vouchers, batch_id)
        staged = self._outbox.read_version(batch_id)
        if self.mirror and is_new_batch:
            self.mirror.append_once(staged.select(*LOG_COLUMNS), LOG_TABLE)
        elif self.mirror:
            self.mirror.append_missing(staged.select(*LOG_COLUMNS), LOG_TABLE, "id")
        # Reassigned IDs differ from message IDs, so later batches must treat them as another writer's.
        has_reassigned_ids = (
            other_vouchers is not None
            and not staged.filter("id != message_id").isEmpty()
        )
        writer = "renumbered" if has_reassigned_ids else self._name
        self.log.take_files(self._outbox.folder_of(batch_id), writer)


def _parse_events(batch: DataFrame) -> DataFrame:
    """Extract the event fields, keeping the raw ``payload`` only for rows that fail to parse."""
    batch = repartition_small_scan(
        batch.withColumnRenamed("message_id", "event_id"), "event_id"
    )
    if "payload" in batch.columns:
        events = parse_messages(batch)
    else:
        events = batch.withColumns(
            {"payload": lit(None).cast("string"), "is_event": lit(True)}
        )
    malformed_payload = when(~col("is_event"), col("payload")).alias("payload")
    return events.select(
        "event_id", "received_at", *EVENT_FIELDS, "is_event", malformed_payload
    )


def serve_vouchers(
    spark: SparkSession,
    topic: str,
    data_dir: str,
    output_dir: str,
    *,
    distance_divisor: float = SERVICE_DISTANCE_DIVISOR,
    interval: str | None = None,
    run_no: int = 1,
    mirror: Database | None = None,
    dimensions: str | None = None,
    log_dir: str | None = None,
    batch_messages: int = MAX_MESSAGES_PER_BATCH,
) -> None:
    """Run the voucher service on a topic, resuming from its last checkpoint.

    With a trigger ``interval`` such as "30 seconds" it runs indefinitely; otherwise it stops once
    caught up. A backlog is processed in micro-batches of about ``batch_messages`` messages, each
    committed as it completes. Campaigns and profiles are read from ``dimensions``, a JDBC URL or
    folder that defaults to ``data_dir``.
    """
    rules = read_rulebook(spark, dimensions or data_dir, distance_divisor)
    profiles = ProfileTable(spark, data_dir, dimensions)
    service = VoucherService(
        spark, rules, profiles, output_dir, run_no, mirror, log_dir
    )
    service.run(open_topic(topic).stream(spark, batch_messages), interval)


def stream_vouchers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    distance_divisor: float = SERVICE_DISTANCE_DIVISOR,
    increments: int = DEFAULT_INCREMENTS,
) -> DataFrame:
    """Replay the stored messages through the voucher service and return its log."""
    rules = read_rulebook(spark, data_dir, distance_divisor)
    service = VoucherService(spark, rules, ProfileTable(spark, data_dir), output_dir)
    return service.replay(
        read_table(spark, data_dir, "dpi_messages"), "message_id", increments
    )


def resume_voucher_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stop_at: datetime = DEFAULT_CUTOFF_TIME,
) -> DataFrame:
    """Stop the service at ``stop_at``, restart it, then restart it again with no new messages.

    Returns the combined log of all three runs, with the run number of each voucher.
    """
    folder = resolve_output_folder(spark, output_dir)
    rules = read_rulebook(spark, data_dir).frozen()
    profiles = ProfileTable(spark, data_dir)
    source = TableReplaySource(read_table(spark, data_dir, "dpi_messages"), folder)
    before_cutoff = col("received_at") < stop_at
    for run_no, predicate in enumerate(
        [before_cutoff, ~before_cutoff, lit(False)], start=1
    ):
        source.deliver(predicate)
        service = VoucherService(spark, rules, profiles, folder, run_no)
        service.run(source.stream())
    columns = "message_id", "msisdn", "store_id", "type_ad", "run_no"
    return service.read_with_origin().select(*columns)


def stream_profile_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    edit_at: datetime = DEFAULT_CUTOFF_TIME,
) -> DataFrame:
    """Upsert the CRM updates while the service runs, so that they affect only later events."""
    folder = resolve_output_folder(spark, output_dir)
    copy_tables(spark, data_dir, folder, "crm_data")
    profiles = ProfileTable(spark, folder)
    service = VoucherService(spark, read_rulebook(spark, data_dir), profiles, folder)
    updates = read_table(spark, data_dir, "crm_updates")
    source = TableReplaySource(read_table(spark, data_dir, "dpi_events"), folder)
    before_cutoff = col("received_at") < edit_at

    if profiles.edits.list_versions():
        # Finish the previous replay with its updates applied, then clear them so that this
        # replay's pre-cutoff events see the original profiles.
        service.run(source.stream())
        profiles.edits.upsert(updates.limit(0), 1)
    source.deliver(before_cutoff)
    (query,) = service.start(source.stream(), interval="0 seconds")
    try:
        query.processAllAvailable()
        profiles.edits.upsert(updates, 1, prefer=[desc("update_id")])
        source.deliver(~before_cutoff)
        query.processAllAvailable()
    finally:
        query.stop()
    return service.read_with_origin().select(
        col("message_id").alias("event_id"), "msisdn", "age", "store_id", "type_ad"
    )

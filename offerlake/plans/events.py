"""Browsing event ingestion: probe CSV files, topic messages and the silver table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    create_map,
    from_json,
    get,
    isnan,
    json_object_keys,
    lit,
    map_keys,
    map_values,
    when,
)

from offerlake.functions.clock import is_on_dates, utc_date
from offerlake.functions.geo import is_valid_coordinate
from offerlake.functions.payloads import decode_json_object, encode_json_object
from offerlake.functions.text import blank_to_null, is_non_empty
from offerlake.operators.costly import repartition_small_scan, with_expensive_columns
from offerlake.operators.joins import HotKeys, broadcast_if_small
from offerlake.operators.ranking import first_row_per_key, head
from offerlake.operators.spatial import with_position
from offerlake.schemas import EVENT_FIELDS
from offerlake.sources.csv_files import parse_csv_lines, read_csv_lines
from offerlake.sources.lake import read_table, replace_dates, replace_table, table_path
from offerlake.sources.topics import Topic, open_topic
from offerlake.targeting.eligibility import has_valid_position
from offerlake.workspace import materialize, resolve_output_folder

# Deduplication key: an event resent by a probe repeats these values with a new id and arrival time.
EVENT_CONTENT = ("event_time", *EVENT_FIELDS)

_DESCRIPTIVE_COLUMNS = ("domain", "new_category", "province_name", "province_id")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse payloads into string event columns and add ``is_event``, false for unusable JSON."""
    decoded = with_expensive_columns(
        messages, event=decode_json_object("payload", EVENT_FIELDS)
    )
    is_event = col("event").isNotNull()
    return decoded.select(*messages.columns, "event.*", is_event.alias("is_event"))


def message_lineage_columns() -> list[Column]:
    """Extract the source CSV ``line_id`` and ``file_name`` from the message headers."""
    headers = col("headers")
    line_id = headers["line_id"].cast("bigint")
    return [line_id.alias("line_id"), headers["file_name"].alias("file_name")]


def publish_lines(
    lines: DataFrame,
    topic: Topic,
    output_dir: str,
    first: int | None = None,
    *,
    once: bool = False
) -> None:
    """Publish each CSV data line to a topic as a JSON object keyed by its file's column names.

    Message headers identify the source line. If ``once`` is set, lines already in the topic are
    skipped. Malformed lines are written to ``rejected_lines``.
    """
    records = _parse_valid_records(lines, output_dir)
    if once:
        published = topic.read(lines.sparkSession).select(*message_lineage_columns())
        records = records.join(published, published.columns, "left_anti")
    if first is not None:
        records = head(records, ["line_id"], first)
    headers = create_map(
        lit("line_id"),
        col("line_id").cast("string"),
        lit("file_name"),
        col("file_name"),
    )
    payload = encode_json_object("field_names", "field_values")
    topic.publish(records.select(payload.alias("payload"), headers.alias("headers")))


def publish_event_files(
    spark: SparkSession,
    event_csv: str,
    topic: str,
    output_dir: str,
    *,
    first: int | None = None
) -> None:
    """Publish probe CSV files to a topic. Set ``first`` to limit the row count for a trial run."""
    publish_lines(
        read_csv_lines(spark, event_csv), open_topic(topic), output_dir, first
    )


def publish_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str | None = None
) -> DataFrame:
    """Idempotently publish the data rows of ``dpi_csv_lines`` as JSON and read the topic back."""
    folder = resolve_output_folder(spark, output_dir)
    destination = open_topic(topic or table_path(folder, "dpi_messages"))
    publish_lines(
        read_table(spark, data_dir, "dpi_csv_lines"), destination, folder, once=True
    )
    fields = from_json("payload", "map<string,string>")
    return with_expensive_columns(destination.read(spark), fields=fields).select(
        *message_lineage_columns(),
        "payload",
        map_keys("fields").alias("field_names"),
        map_values("fields").alias("field_values"),
    )


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize stored events to the ``dpi_messages`` schema for replay to a consumer."""
    payload = encode_json_object(lit(list(EVENT_FIELDS)), array(*EVENT_FIELDS))
    return read_table(spark, data_dir, "dpi_events").select(
        col("event_id").alias("message_id"), "received_at", payload.alias("payload")
    )


def scan_event_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse probe CSV lines into string event columns, resolving each by header name."""
    lines = read_table(spark, data_dir, "dpi_csv_lines")
    event_cols = (
        get("field_values", array_position("field_names", name) - 1).alias(name)
        for name in EVENT_FIELDS
    )
    records = _parse_valid_records(lines, resolve_output_folder(spark, output_dir))
    return records.select("line_id", "file_name", *event_cols)


def decode_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode each topic message and add a ``status`` showing whether it is valid for targeting.

    Messages with status ``bad_json`` or ``bad_coordinates`` are also written to ``quarantine``.
    """
    messages = repartition_small_scan(
        read_table(spark, data_dir, "dpi_messages"), "message_id"
    )
    status = (
        when(~col("is_event"), "bad_json")
        .when(~has_valid_position(), "bad_coordinates")
        .when(isnan("lat") | isnan("lon"), "nan_position")
        .otherwise("ok")
    )
    is_ok = col("status") == "ok"
    is_invalid = col("status").isin("bad_json", "bad_coordinates")
    lacks_domain = col("is_event") & ~array_contains(
        json_object_keys("payload"), "domain"
    )
    decoded = materialize(
        with_position(parse_messages(messages))
        .withColumn("status", status)
        .withColumns(
            {
                "latitude": when(is_ok, col("lat")),
                "longitude": when(is_ok, col("lon")),
                "domain": coalesce("domain", when(lacks_domain, "")),
                "payload": when(is_invalid, col("payload")),
            }
        )
        .select(*messages.columns, "status", *EVENT_FIELDS)
    )
    path = table_path(resolve_output_folder(spark, output_dir), "quarantine")
    replace_table(decoded.filter(is_invalid).select(*messages.columns, "status"), path)
    return decoded.select("message_id", "status", *EVENT_FIELDS)


def head_events(spark: SparkSession, data_dir: str, *, rows: int = 5) -> DataFrame:
    """Return the first ``rows`` events by id, as published in a trial run."""
    events = read_table(spark, data_dir, "dpi_events").select("event_id", *EVENT_FIELDS)
    return head(events, ["event_id"], rows)


def silver_events(
    events: DataFrame, profiles: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Deduplicate and cast events, enriching them with profile fields and the catalog category."""
    deduped = first_row_per_key(events, EVENT_CONTENT, ["received_at", "event_id"])
    enriched = HotKeys.of(events, ["msisdn"]).join(
        deduped, profiles.select("msisdn", "age", "gender"), "left", "event_id"
    )
    categories = catalog.filter(is_non_empty("domain")).select(
        "domain", col("category").alias("catalog_category")
    )
    joined = with_position(
        enriched.join(broadcast_if_small(categories), "domain", "left")
    )
    has_valid_coords = is_valid_coordinate("lat", "lon")
    return joined.select(
        "event_id",
        utc_date("event_time").alias("event_date"),
        "event_time",
        "msisdn",
        when(has_valid_coords, col("lat")).alias("latitude"),
        when(has_valid_coords, col("lon")).alias("longitude"),
        *(blank_to_null(name).alias(name) for name in _DESCRIPTIVE_COLUMNS),
        "age",
        *(blank_to_null(name).alias(name) for name in ("gender", "catalog_category")),
    )


def build_silver_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    dates: Sequence[date] = ()
) -> DataFrame:
    """Build the silver events table, partitioned by event date, or rebuild only ``dates``.

    Events missing ``msisdn`` or ``event_time`` are written to ``silver_rejected``.
    """
    folder = resolve_output_folder(spark, output_dir)
    events = read_table(spark, data_dir, "dpi_events")
    reason = when(~is_non_empty("msisdn"), "missing_msisdn").otherwise(
        "missing_event_time"
    )
    is_valid = is_non_empty("msisdn") & col("event_time").isNotNull()
    rejected = events.filter(~is_valid).withColumn("reason", reason)
    replace_table(rejected, table_path(folder, "silver_rejected"))
    silver = silver_events(
        events.filter(is_valid & is_on_dates("event_time", dates)),
        read_table(spark, data_dir, "crm_data"),
        read_table(spark, data_dir, "domain_data"),
    )
    return replace_dates(
        silver, table_path(folder, "silver_events"), "event_date", dates
    )


def _parse_valid_records(lines: DataFrame, output_dir: str) -> DataFrame:
    records, rejected = parse_csv_lines(lines)
    replace_table(rejected, table_path(output_dir, "rejected_lines"))
    return records

"""Event topics backed by Kafka or by a directory that emulates it.

Both accept rows with a ``payload`` and a ``headers`` map. Both return ``message_id``,
``received_at``, ``payload`` and ``headers``, starting from the earliest message.
"""

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    current_timestamp,
    map_entries,
    map_from_entries,
    monotonically_increasing_id,
    shiftleft,
)

from offerlake.operators.sequences import next_id
from offerlake.schemas import TABLES
from offerlake.sources.lake import append_rows, read_or_empty, stream_parquet

MESSAGE_COLUMNS = {**TABLES["dpi_messages"], "headers": "map<string,string>"}

_OFFSET_BITS = 48
# Approximate size of one message in a Parquet file.
_STORED_MESSAGE_BYTES = 40


@dataclass(frozen=True)
class FolderTopic:
    """A topic that stores messages as Parquet files in a directory."""

    path: str

    def publish(self, messages: DataFrame) -> None:
        """Append messages, assigning IDs greater than any existing ID."""
        first_id = next_id(self.read(messages.sparkSession), "message_id")
        with_metadata = messages.withColumns(
            {
                "message_id": monotonically_increasing_id() + first_id,
                "received_at": current_timestamp(),
            }
        )
        append_rows(with_metadata.select(*MESSAGE_COLUMNS), self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return read_or_empty(spark, self.path, MESSAGE_COLUMNS)

    def stream(self, spark: SparkSession, batch_size: int | None = None) -> DataFrame:
        """Stream whole files in micro-batches of roughly ``batch_size`` messages."""
        max_batch_bytes = batch_size and batch_size * _STORED_MESSAGE_BYTES
        return stream_parquet(spark, self.path, MESSAGE_COLUMNS, max_batch_bytes)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The Spark session requires the ``spark-sql-kafka-0-10`` package."""

    servers: str
    name: str

    def publish(self, messages: DataFrame) -> None:
        """Send each row as one unkeyed UTF-8 message."""
        writer = (
            to_kafka_records(messages).write.format("kafka").option("topic", self.name)
        )
        writer.option("kafka.bootstrap.servers", self.servers).save()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages retained by the topic."""
        return from_kafka_records(
            spark.read.format("kafka").options(**self._options()).load()
        )

    def stream(self, spark: SparkSession, batch_size: int | None = None) -> DataFrame:
        """Stream the topic in micro-batches of at most ``batch_size`` messages."""
        limits = {"maxOffsetsPerTrigger": batch_size} if batch_size else {}
        records = (
            spark.readStream.format("kafka").options(**self._options(), **limits).load()
        )
        return from_kafka_records(records)

    def _options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }


Topic = FolderTopic | KafkaTopic


def open_topic(address: str) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port/name``, or a ``FolderTopic`` otherwise."""
    url = urlsplit(address)
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, url.path.strip("/"))
    return FolderTopic(address)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    return messages.select(
        col("payload").cast("binary").alias("value"),
        map_entries("headers")
        .cast("array<struct<key:string,value:binary>>")
        .alias("headers"),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages, deriving IDs from partition and offset."""
    headers = col("headers").cast("array<struct<key:string,value:string>>")
    deduplicated_headers = F.filter(
        headers,
        lambda header, i: array_position(headers["key"], header["key"]) == i + 1,
    )
    partition_prefix = shiftleft(col("partition").cast("long"), _OFFSET_BITS)
    return records.select(
        (partition_prefix + col("offset")).alias("message_id"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
        map_from_entries(deduplicated_headers).alias("headers"),
    )

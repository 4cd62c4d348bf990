"""Spark session setup and library-specific settings."""

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.offerlake.broadcastBytes"
HOT_KEY_ROWS = "spark.offerlake.hotKeyRows"

_DEFAULTS = {BROADCAST_BYTES: 64 * 1024 * 1024, HOT_KEY_ROWS: 30_000}

_SESSION_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str, config: dict[str, str] | None = None) -> SparkSession:
    """Build a session with defaults; master and resources come from ``config`` or the cluster."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_SESSION_CONFIG, **(config or {})}).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """Return the session's ``BROADCAST_BYTES`` or ``HOT_KEY_ROWS`` value, or its default."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

"""Shared infrastructure for streaming jobs: checkpointing, idempotent writes and table replay."""

from abc import ABC, abstractmethod
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from offerlake.sources.keyed_table import VersionedTable
from offerlake.sources.lake import (
    read_or_empty,
    replace_table,
    stream_parquet,
    table_path,
)
from offerlake.workspace import resolve_output_folder

DEFAULT_INCREMENTS = 3


class StreamJob(ABC):
    """Base class for a streaming query that keeps its tables and checkpoint in one directory.

    Micro-batch n is written as version n of each table. After a failure, Spark retries the batch
    with the same rows and batch ID, so each row is written exactly once.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, output_dir)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that use Spark's streaming operators and state store."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current result from its output tables."""

    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start from the checkpoint, triggering every ``interval`` or, if unset, ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        return [writer.foreachBatch(self.write_batch).start()]

    def run(self, stream: DataFrame, interval: str | None = None) -> None:
        """Start the job and await termination. If one query fails, the others are stopped."""
        queries = running = self.start(stream, interval)
        try:
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()

    def replay(
        self, table: DataFrame, order_col: str, increments: int = DEFAULT_INCREMENTS
    ) -> DataFrame:
        """Replay a table's unprocessed rows in increments, restarting the query for each one."""
        source = TableReplaySource(table, self.folder)
        for range_filter in build_range_filters(source.waiting, order_col, increments):
            source.deliver(range_filter)
            self.run(source.stream())
        return self.read()

    def table(self, name: str, columns: dict[str, str]) -> VersionedTable:
        """Return an output table versioned by micro-batch ID."""
        return VersionedTable(
            self.spark, table_path(self.folder, name), columns, "batch_id"
        )

    def state(self, name: str, columns: dict[str, str]) -> "CarriedState":
        """Return table-backed state, for work that the state store cannot parallelise."""
        return CarriedState(self.spark, f"{self.folder}/state/{name}", columns)


class CarriedState:
    """State persisted as a table between micro-batches.

    Batches alternate between two directories. This keeps storage bounded and lets a retried batch
    read the previous batch's state.
    """

    def __init__(self, spark: SparkSession, path: str, columns: dict[str, str]):
        self.spark = spark
        self.path = path
        self.columns = columns

    def left_by(self, batch_id: int) -> DataFrame:
        """Read the state saved by ``batch_id``. Only valid if at most one later batch has run."""
        return read_or_empty(self.spark, self._folder(batch_id), self.columns)

    def save(self, df: DataFrame, batch_id: int) -> None:
        """Save ``df`` as the state for the next batch to read."""
        replace_table(df.select(*self.columns), self._folder(batch_id))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{'odd' if batch_id % 2 else 'even'}"


class TableReplaySource:
    """Replays a table as a stream by writing it to a staging directory in increments.

    The table's first column is its key. Rows staged by an earlier run are excluded from
    ``waiting``, so only new rows are replayed when the table has grown.
    """

    def __init__(self, table: DataFrame, folder: str):
        path = table_path(folder, "feed")
        self._parts = VersionedTable(
            table.sparkSession, path, dict(table.dtypes), "part"
        )
        self.waiting = table.join(self._parts.history(), table.columns[0], "left_anti")

    def deliver(self, condition: Column) -> None:
        """Stage pending rows that match ``condition``. Conditions must not overlap across calls."""
        next_version = max(self._parts.list_versions(), default=0) + 1
        self._parts.write(self.waiting.filter(condition), next_version)

    def stream(self) -> DataFrame:
        """Read the staged rows as a stream."""
        return stream_parquet(self._parts.spark, self._parts.path, self._parts.columns)


def build_range_filters(
    table: DataFrame, order_col: str, num_ranges: int
) -> list[Column]:
    """Build filters that split a table into equal-width ranges of an ID or timestamp column."""
    is_timestamp = dict(table.dtypes)[order_col] == "timestamp"
    values = unix_micros(order_col) if is_timestamp else col(order_col)
    min_val, max_val = table.agg(
        zeroifnull(F.min(values)), zeroifnull(F.max(values))
    ).first()
    bounds = [
        lit(min_val + (max_val - min_val) * i // num_ranges)
        for i in range(1, num_ranges)
    ]
    above_bounds = [
        col(order_col) > (timestamp_micros(bound) if is_timestamp else bound)
        for bound in bounds
    ]
    return [
        lower & ~upper
        for lower, upper in pairwise([lit(True), *above_bounds, lit(False)])
    ]


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def batch_time() -> Column:
    """Return the start timestamp of the current micro-batch, which is stable across retries.

    When stored in an aggregate, it distinguishes rows that are new in this batch from updated ones.
    """
    return current_timestamp()

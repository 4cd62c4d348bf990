"""Versioned tables that store each version as a plain Parquet partition.

Rewriting a version replaces it, so reruns are idempotent. Concurrent writes to a table are not
supported.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, desc, explode, lead, least, lit, nvl

from offerlake.operators.joins import join_null_safe
from offerlake.operators.ranking import first_row_per_key
from offerlake.sources.lake import (
    empty_table,
    exists,
    list_folder,
    read_or_empty,
    replace_partitions,
    write_text_file,
)
from offerlake.workspace import resolve_output_folder

# Marker file indicating that a version supersedes all earlier versions.
_OVERWRITE_MARKER = "_OVERWRITE"


class VersionedTable:
    """A table partitioned by increasing version number. Empty writes do not create a version."""

    def __init__(
        self, spark: SparkSession, path: str, columns: dict[str, str], version: str
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.version = version

    def create(self) -> None:
        """Create the table if it does not exist, leaving existing versions unchanged."""
        if not exists(self.spark, self.path):
            self.write(empty_table(self.spark, self.columns), 0)

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as the given version."""
        versioned_df = df.select(*self.columns, lit(version).alias(self.version))
        replace_partitions(versioned_df, self.path, self.version, [version])

    def write_once(self, df: DataFrame, version: int) -> bool:
        """Write ``df`` unless the version already exists; return whether it was written.

        A streaming reader of the table would treat rewritten files as new rows.
        """
        if exists(self.spark, self.folder_of(version)):
            return False
        self.write(df, version)
        return True

    def history(self) -> DataFrame:
        """Return all stored rows with their version. Version filters use partition pruning."""
        return read_or_empty(
            self.spark, self.path, {**self.columns, self.version: "int"}
        )

    def read_version(self, version: int) -> DataFrame:
        """Read a single version without listing the other partitions."""
        return read_or_empty(self.spark, self.folder_of(version), self.columns)

    def list_versions(self) -> list[int]:
        """Return the stored version numbers in ascending order."""
        partitions = (
            name.partition("=") for name in list_folder(self.spark, self.path)
        )
        return sorted(
            int(value) for column, _, value in partitions if column == self.version
        )

    def folder_of(self, version: int) -> str:
        """Return the partition path for a version."""
        return f"{self.path}/{self.version}={version}"


class KeyedTable(VersionedTable):
    """A merge-on-read table that resolves each key to its latest row. Key matching is null-safe.

    An upsert writes only the incoming rows, so its cost is independent of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: dict[str, str],
        version: str,
        keys: Sequence[str],
    ):
        super().__init__(spark, path, columns, version)
        self.keys = list(keys)

    def upsert(self, df: DataFrame, version: int, prefer: Sequence = ()) -> None:
        """Insert new keys and update existing ones; nothing is deleted.

        If ``df`` may have duplicate keys, pass a ``prefer`` sort order to keep the first of each.
        """
        self.write(first_row_per_key(df, self.keys, prefer) if prefer else df, version)

    def overwrite(self, df: DataFrame, version: int, prefer: Sequence = ()) -> None:
        """Replace the table contents with ``df`` as of this version, even if ``df`` is empty.

        Earlier versions remain readable. A failed overwrite has at most upserted its rows.
        """
        self.upsert(df, version, prefer)
        write_text_file(
            self.spark, f"{self.folder_of(version)}/{_OVERWRITE_MARKER}", ""
        )

    def live_rows(self, as_of: int | None = None) -> DataFrame:
        """Return all rows since the last overwrite, superseded or not, optionally as of a version."""
        df = self.history()
        version_col = col(self.version)
        if as_of is not None:
            df = df.filter(version_col <= as_of)
        last_overwrite = next(
            (v for v in self._overwrites() if as_of is None or v <= as_of), None
        )
        return (
            df if last_overwrite is None else df.filter(version_col >= last_overwrite)
        )

    def read_snapshot(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key with its version, optionally filtered to ``keys``."""
        df = self.live_rows()
        if keys is not None:
            df = join_null_safe(df, keys, self.keys, "left_semi")
        return self._latest(df)

    def read_as_of(self, version: int) -> DataFrame:
        """Return the table snapshot as of ``version``."""
        return self._latest(self.live_rows(version))

    def read_incremental(self, after_version: int) -> DataFrame:
        """Return the latest row per key written after a version, without reading earlier ones."""
        return self._latest(self.live_rows().filter(col(self.version) > after_version))

    def read_as_of_each(self, versions: Sequence[int], as_of_col: str) -> DataFrame:
        """Return a snapshot for each of ``versions`` in one pass, labelled by ``as_of_col``."""
        valid_from = col(self.version)
        overwrites = lit(list(self._overwrites())).cast("array<int>")
        next_update = lead(valid_from).over(
            Window.partitionBy(*self.keys).orderBy(valid_from)
        )
        next_overwrite = array_min(F.filter(overwrites, lambda v: v > valid_from))
        df = self.history().withColumn("_ended", least(next_update, next_overwrite))
        valid_versions = F.filter(
            lit(list(versions)).cast("array<int>"),
            lambda v: (v >= valid_from) & nvl(v < col("_ended"), lit(True)),
        )
        return df.select(
            explode(valid_versions).alias(as_of_col), *self.columns, valid_from
        )

    def compact_into(self, path: str) -> "KeyedTable":
        """Copy the table to ``path`` without superseded rows to speed up snapshot reads.

        Snapshots and incremental reads of the copy are unchanged; only time travel is lost.
        """
        replace_partitions(self.read_snapshot(), path, self.version)
        return KeyedTable(self.spark, path, self.columns, self.version, self.keys)

    def _overwrites(self) -> Iterator[int]:
        """Yield the versions that overwrote the whole table, latest first."""
        for version in reversed(self.list_versions()):
            if exists(self.spark, f"{self.folder_of(version)}/{_OVERWRITE_MARKER}"):
                yield version

    def _latest(self, df: DataFrame) -> DataFrame:
        return first_row_per_key(df, self.keys, [desc(self.version)])


def deliveries(df: DataFrame, column: str) -> Iterator[tuple[int, DataFrame]]:
    """Yield each batch number in ``column`` with its rows, in ascending order.

    The input is written once, partitioned by batch number, to avoid a full scan per batch.
    """
    spark = df.sparkSession
    batches = VersionedTable(
        spark, resolve_output_folder(spark), dict(df.drop(column).dtypes), column
    )
    df.write.partitionBy(column).parquet(batches.path)
    for batch_no in batches.list_versions():
        yield batch_no, batches.read_version(batch_no).withColumn(column, lit(batch_no))

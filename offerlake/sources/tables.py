"""Storage backends for data model tables: a data lake directory or a relational database."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.schemas import TABLES
from offerlake.sources.database import Database
from offerlake.sources.lake import (
    append_rows,
    empty_table,
    ensure_tables,
    read_table,
    table_path,
)

NUM_READ_PARTITIONS = 8

_NO_PUSHDOWN_OPTIONS = {"pushDownPredicate": "false"}


@dataclass(frozen=True)
class LakeTables:
    """Parquet tables stored under a single directory."""

    spark: SparkSession
    folder: str

    def ensure(self, *names: str) -> None:
        """Create the named tables if they are missing, preserving existing data."""
        ensure_tables(self.spark, self.folder, *names)

    def read(self, name: str) -> DataFrame:
        """Read a full table with its declared schema."""
        return read_table(self.spark, self.folder, name)

    def append(self, df: DataFrame, name: str) -> None:
        """Append rows without deduplicating."""
        append_rows(df.select(*TABLES[name]), table_path(self.folder, name))


@dataclass(frozen=True)
class DatabaseTables:
    """JDBC equivalent of ``LakeTables``. Reads are partitioned by the table's key (first column)."""

    spark: SparkSession
    database: Database

    def ensure(self, *names: str) -> None:
        for name in names:
            self.database.append(empty_table(self.spark, TABLES[name]), name)

    def read(self, name: str) -> DataFrame:
        # Disable predicate pushdown because the database compares strings using its own collation.
        source = replace(
            self.database, properties=self.database.properties | _NO_PUSHDOWN_OPTIONS
        )
        key, key_type = next(iter(TABLES[name].items()))
        if key_type == "string":
            return cast_to_table_schema(
                name, source.scan_by_ending(self.spark, name, key)
            )
        ranges = source.key_ranges(self.spark, name, key, NUM_READ_PARTITIONS)
        return cast_to_table_schema(name, source.scan(self.spark, name, key, ranges))

    def append(self, df: DataFrame, name: str) -> None:
        self.database.append_once(df.select(*TABLES[name]), name)


Tables = LakeTables | DatabaseTables


def is_jdbc_url(address: str) -> bool:
    """Return whether ``address`` is a JDBC URL rather than a path."""
    return address.startswith("jdbc:")


def open_tables(spark: SparkSession, address: str) -> Tables:
    """Return the storage backend for a JDBC URL or directory path."""
    if is_jdbc_url(address):
        return DatabaseTables(spark, Database.from_environment(address))
    return LakeTables(spark, address)


def cast_to_table_schema(name: str, df: DataFrame) -> DataFrame:
    """Select and cast database columns to match the declared schema of table ``name``."""
    return df.select(
        *(F.col(col).cast(dtype).alias(col) for col, dtype in TABLES[name].items())
    )

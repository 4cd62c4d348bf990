"""Read and write relational tables over JDBC."""

import os
from contextlib import closing
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from offerlake.workspace import materialize

_FETCH_SIZE = "10000"
_MAX_RANGE_SKEW = 1.5
_STAGING_ATTEMPTS = 3


class KeyRange(NamedTuple):
    """An inclusive key range from ``lowest`` to ``highest``, with its row count."""

    rows: int
    lowest: int
    highest: int


@dataclass(frozen=True)
class Database:
    """A JDBC connection. ``properties`` holds user, password and any other Spark JDBC option."""

    url: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_environment(cls, url: str) -> "Database":
        """Create an instance using ``OFFERLAKE_DB_USER`` and ``OFFERLAKE_DB_PASSWORD``, if set."""
        creds = {
            name: os.getenv(f"OFFERLAKE_DB_{name.upper()}")
            for name in ("user", "password")
        }
        return cls(
            url, {name: value for name, value in creds.items() if value is not None}
        )

    def quote(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        quote_char = "`" if self.url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
        return f"{quote_char}{column.replace(quote_char, quote_char * 2)}{quote_char}"

    def key_ranges(
        self, spark: SparkSession, table: str, key: str, readers: int
    ) -> list[KeyRange]:
        """Partition a table by integer key into balanced ranges for parallel reads.

        Equal-width ranges are skewed when ids have large gaps, so the largest range is repeatedly
        bisected instead, with row counts pushed down to the database.
        """
        column = self.quote(key)

        def query_range(predicate: str) -> KeyRange:
            aggregates = f"COUNT(*) AS n, MIN({column}) AS lo, MAX({column}) AS hi"
            query = f"(SELECT {aggregates} FROM {table} WHERE {predicate}) totals"
            row = spark.read.jdbc(self.url, query, properties=self._options()).first()
            return KeyRange(*(int(value or 0) for value in row))

        ranges = [query_range(f"{column} IS NOT NULL")]
        max_rows = _MAX_RANGE_SKEW * ranges[0].rows / readers
        while (
            largest := max(ranges)
        ).rows > max_rows and largest.lowest < largest.highest:
            midpoint = (largest.lowest + largest.highest) // 2
            ranges.remove(largest)
            ranges.append(
                query_range(f"{column} BETWEEN {largest.lowest} AND {midpoint}")
            )
            ranges.append(
                query_range(f"{column} BETWEEN {midpoint + 1} AND {largest.highest}")
            )
        return ranges

    def scan(
        self, spark: SparkSession, table: str, key: str, ranges: list[KeyRange]
    ) -> DataFrame:
        """Read the rows in the given key ranges, using one partition per range."""
        predicates = [
            f"{self.quote(key)} BETWEEN {low} AND {high}" for _, low, high in ranges
        ]
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options()
        )

    def scan_by_ending(self, spark: SparkSession, table: str, key: str) -> DataFrame:
        """Read a table with one partition per last digit of its string key, plus a catch-all."""
        column = self.quote(key)
        predicates = [f"{column} LIKE '%{digit}'" for digit in range(10)]
        predicates.append(f"({column} IS NULL OR NOT ({' OR '.join(predicates)}))")
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options()
        )

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows to a table, creating it if needed. Task retries may write duplicates."""
        df.write.jdbc(self.url, table, mode="append", properties=self._options())

    def append_once(self, df: DataFrame, table: str) -> None:
        """Append all rows atomically and exactly once.

        Tasks write to ``<table>_staging``. If the row count shows no duplicates from task retries,
        the database copies the rows to the target table in a single statement.
        """
        spark = df.sparkSession
        staging = f"{table}_staging"
        df = materialize(df)
        expected_count = df.count()
        self.append(df.limit(0), table)
        columns = ", ".join(map(self.quote, df.columns))
        jdbc_properties = spark._jvm.java.util.Properties()
        jdbc_properties.putAll(self.properties)
        insert_sql = f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}"
        connect = spark._jvm.java.sql.DriverManager.getConnection
        with closing(connect(self.url, jdbc_properties)) as connection:
            statement = connection.createStatement()
            for _ in range(_STAGING_ATTEMPTS):
                df.write.jdbc(
                    self.url, staging, mode="overwrite", properties=self._options()
                )
                if self._read(spark, staging).count() == expected_count:
                    statement.execute(insert_sql)
                    statement.execute(f"DROP TABLE {staging}")
                    return
        raise OSError(f"Retried tasks kept repeating rows in {staging}.")

    def append_missing(self, df: DataFrame, table: str, key: str) -> None:
        """Retry an append idempotently by inserting only rows whose key is not in the table."""
        self.append(df.limit(0), table)
        min_key, max_key = df.agg(F.min(key), F.max(key)).first()
        target = self._read(df.sparkSession, table)
        existing = target.filter(col(key).between(lit(min_key), lit(max_key)))
        self.append_once(df.join(existing, key, "left_anti"), table)

    def _read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.jdbc(self.url, table, properties=self._options())

    def _options(self) -> dict[str, str]:
        return {"fetchsize": _FETCH_SIZE, "batchsize": _FETCH_SIZE, **self.properties}

"""Read and write Parquet tables on any file system supported by Spark."""

from collections.abc import Iterable, Sequence
from contextlib import closing
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offerlake.schemas import TABLES, to_ddl


def table_path(base_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a data model table with its declared schema."""
    return read_parquet(spark, table_path(base_dir, name), TABLES[name])


def read_parquet(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """Read exactly the given columns from a Parquet table, regardless of its partitioning."""
    return spark.read.schema(to_ddl(columns)).parquet(path).selectExpr(*columns)


def read_files(
    spark: SparkSession, paths: Iterable[str], columns: dict[str, str]
) -> DataFrame:
    """Read the given columns from Parquet files, searching directories recursively."""
    if not (paths := list(paths)):
        return empty_table(spark, columns)
    return spark.read.schema(to_ddl(columns)).parquet(*paths, recursiveFileLookup=True)


def stream_parquet(
    spark: SparkSession,
    path: str,
    columns: dict[str, str],
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Read a Parquet table as a file stream, including its subdirectories.

    If ``max_batch_bytes`` is set, files beyond that limit are deferred to later micro-batches.
    """
    limits = {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    reader = spark.readStream.schema(to_ddl(columns)).options(**limits)
    return reader.parquet(path, recursiveFileLookup=True)


def empty_table(spark: SparkSession, columns: dict[str, str]) -> DataFrame:
    """Return an empty DataFrame with the given column names and types."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, including the scheme, that Spark resolves ``path`` to."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [entry.getPath().getName() for entry in entries]


def move_file(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file to ``destination``, which must not already exist."""
    file_system, source_path = _get_filesystem_and_path(spark, source)
    if exists(spark, destination) or not file_system.rename(
        source_path, _get_filesystem_and_path(spark, destination)[1]
    ):
        raise OSError(f"Cannot move {source} to {destination}.")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file without triggering a Spark job."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a file written by ``write_text_file``, returning an empty string if it is missing."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_or_empty(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, path):
        return empty_table(spark, columns)
    return read_parquet(spark, path, columns)


def ensure_tables(spark: SparkSession, base_dir: str, *names: str) -> None:
    """Create the named data model tables if they are missing, preserving existing data."""
    for name in names:
        empty_table(spark, TABLES[name]).write.mode("ignore").parquet(
            table_path(base_dir, name)
        )


def copy_tables(
    spark: SparkSession, source: str, destination: str, *names: str
) -> None:
    """Copy the named tables to ``destination``, skipping any that are already there."""
    for name in names:
        path = table_path(destination, name)
        # Check for data files, since a failed copy leaves a directory without any.
        if not read_or_empty(spark, path, TABLES[name]).inputFiles():
            append_rows(read_table(spark, source, name), path)


def append_rows(rows: DataFrame, path: str) -> None:
    """Append rows to a table without deduplicating."""
    rows.write.mode("append").parquet(path)


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a table with ``rows`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return _read_back(rows, path)


def replace_partitions(
    rows: DataFrame, path: str, column: str, values: Iterable = ()
) -> None:
    """Overwrite the ``column`` partitions present in ``rows`` using dynamic partition overwrite.

    Partitions listed in ``values`` but absent from ``rows`` are emptied; all others are unchanged.
    Spark commits partitions only after the whole write succeeds, so a failed write is safe to retry.
    """
    spark = rows.sparkSession
    partition_dirs = (f"{path}/{column}={value}" for value in values)
    files_before = {
        directory: set(list_folder(spark, directory)) for directory in partition_dirs
    }
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(column).parquet(path)
    for directory, file_names in files_before.items():
        if file_names and file_names == set(list_folder(spark, directory)):
            replace_table(empty_table(spark, dict(rows.drop(column).dtypes)), directory)


def replace_dates(
    rows: DataFrame, path: str, column: str, dates: Sequence[date] = ()
) -> DataFrame:
    """Overwrite the partitions for ``dates`` (the whole table by default) and read the table back.

    Rebalancing writes one file per small partition and splits large ones across multiple tasks.
    """
    rebalanced = rows.hint("rebalance", column)
    if dates:
        replace_partitions(rebalanced, path, column, dates)
    else:
        writer = rebalanced.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(column).parquet(path)
    return _read_back(rows, path)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    return read_parquet(rows.sparkSession, path, dict(rows.dtypes))

"""Incremental voucher log reads that return each row once, including late-arriving rows.

A timestamp alone would miss late rows, so a bookmark records what existed at the last read (lake
files or the highest database id) together with the cutoff applied to those rows.
"""

from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, unix_millis

from offerlake.sources.database import Database
from offerlake.sources.lake import read_files
from offerlake.sources.tables import (
    NUM_READ_PARTITIONS,
    is_jdbc_url,
    open_tables,
    cast_to_table_schema,
)
from offerlake.sources.voucher_log import LOG_COLUMNS, LOG_TABLE


@dataclass(frozen=True)
class Increment:
    """New ``rows`` from an incremental read and a JSON-serializable ``bookmark`` for the next one.

    If ``from_start`` is true, the rows are a full reload and replace all previously read data.
    """

    rows: DataFrame
    bookmark: dict
    from_start: bool


def open_voucher_log(
    spark: SparkSession, source: str, cutoff: datetime | None = None
) -> DataFrame:
    """Read vouchers created before ``cutoff`` (all if unset) from a JDBC URL or Parquet path."""
    if is_jdbc_url(source):
        return (
            open_tables(spark, source).read(LOG_TABLE).filter(_is_before_cutoff(cutoff))
        )
    return read_files(spark, [source], LOG_COLUMNS).filter(_is_before_cutoff(cutoff))


def read_increment(
    spark: SparkSession, source: str, bookmark: dict, cutoff: datetime | None = None
) -> Increment:
    """Return the ``open_voucher_log`` rows that are new since ``bookmark``.

    Falls back to a full reload if the bookmark is empty or has a later cutoff, or if a previously
    read file has changed, for example through compaction or data erasure.
    """
    earlier = (
        datetime.fromisoformat(bookmark["cutoff"]) if bookmark.get("cutoff") else None
    )
    if cutoff and (earlier is None or cutoff < earlier):
        bookmark = {}
    read = _read_database_increment if is_jdbc_url(source) else _read_file_increment
    df, next_bookmark, from_start = read(spark, source, bookmark, earlier, cutoff)
    next_bookmark["cutoff"] = cutoff and cutoff.isoformat()
    return Increment(df.filter(_is_before_cutoff(cutoff)), next_bookmark, from_start)


def _read_database_increment(
    spark: SparkSession,
    url: str,
    bookmark: dict,
    earlier: datetime | None,
    _: datetime | None,
) -> tuple[DataFrame, dict, bool]:
    database = Database.from_environment(url)
    ranges = database.key_ranges(spark, LOG_TABLE, "id", NUM_READ_PARTITIONS)
    df = cast_to_table_schema(LOG_TABLE, database.scan(spark, LOG_TABLE, "id", ranges))
    if (last_seen_id := bookmark.get("highest_id")) is not None:
        df = df.filter((col("id") > last_seen_id) | ~_is_before_cutoff(earlier))
    highest_id = max(
        (key_range.highest for key_range in ranges if key_range.rows), default=None
    )
    return df, {"highest_id": highest_id}, last_seen_id is None


def _read_file_increment(
    spark: SparkSession,
    path: str,
    bookmark: dict,
    earlier: datetime | None,
    cutoff: datetime | None,
) -> tuple[DataFrame, dict, bool]:
    """Read new files, plus ``unfinished`` ones that had rows at or after the previous cutoff."""
    files = _list_file_fingerprints(spark, path)
    seen_files = bookmark.get("files", {})
    if not seen_files.items() <= files.items():
        seen_files = {}
    new = sorted(files.keys() - seen_files.keys())
    pending = bookmark["unfinished"] if seen_files else []
    pending_df = read_files(spark, pending, LOG_COLUMNS).filter(
        ~_is_before_cutoff(earlier)
    )
    df = read_files(spark, new, LOG_COLUMNS).union(pending_df)
    next_bookmark = {
        "files": files,
        "unfinished": _find_files_past_cutoff(spark, new + pending, cutoff),
    }
    return df, next_bookmark, not seen_files


def _list_file_fingerprints(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each file in a table to its size and modification time without reading its contents."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    fingerprint = concat_ws("@", "length", unix_millis("modificationTime"))
    parallelism = spark.sparkContext.defaultParallelism
    return dict(listing.select("path", fingerprint).coalesce(parallelism).collect())


def _find_files_past_cutoff(
    spark: SparkSession, paths: list[str], cutoff: datetime | None
) -> list[str]:
    """Return files with rows at or after ``cutoff``. Parquet statistics prune most other files."""
    if not paths or cutoff is None:
        return []
    df = read_files(spark, paths, LOG_COLUMNS).filter(~_is_before_cutoff(cutoff))
    names = {
        unquote(name)
        for (name,) in df.select("_metadata.file_name").distinct().collect()
    }
    return [path for path in paths if path.rpartition("/")[2] in names]


def _is_before_cutoff(cutoff: datetime | None) -> Column:
    return lit(True) if cutoff is None else col("created_at") < cutoff

"""Hard-delete subscribers from stored tables so that no data file retains their rows."""

import json
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from offerlake.functions.clock import utc_date
from offerlake.functions.text import blank_to_null
from offerlake.operators.joins import broadcast_if_small
from offerlake.sources.lake import (
    exists,
    list_folder,
    read_text_file,
    read_parquet,
    read_table,
    replace_table,
    table_path,
    write_text_file,
)
from offerlake.workspace import materialize_as_table, self_cleaning

# Tables containing subscriber data, mapped to their timestamp column, if any.
_DATED_BY = {
    "crm_data": None,
    "crm_updates": "updated_at",
    "dpi_events": "received_at",
    "log_voucher": "created_at",
}
_ACCOUNT = ["table_name", "record_date"]


def erase_from_table(spark: SparkSession, path: str, numbers: DataFrame) -> None:
    """Delete rows whose ``msisdn`` is in ``numbers`` from all versions of a Parquet table.

    Only affected partitions are rewritten. Retained rows are staged next to the table first, so an
    interrupted run can be retried without data loss. Requires exclusive access to the table.
    """
    staging = _staging_path(path)
    _commit_rewrite(spark, path)
    numbers = broadcast_if_small(numbers.select("msisdn").distinct())
    for partition in _list_partitions(spark, path):
        subscribers = read_parquet(spark, partition, {"msisdn": "string"})
        matched = subscribers.join(numbers, "msisdn", "left_semi")
        if matched.isEmpty():
            continue
        existing = spark.read.parquet(partition, mergeSchema=True)
        retained = existing.join(numbers, "msisdn", "left_anti").select(
            *existing.columns
        )
        replace_table(retained, f"{staging}/rows")
        markers = [
            name
            for name in list_folder(spark, partition)
            if re.fullmatch("_[A-Z]+", name)
        ]
        write_text_file(
            spark,
            f"{staging}/pending",
            json.dumps({"folder": partition, "marks": markers}),
        )
        _commit_rewrite(spark, path)


def erase_listed_subscribers(
    spark: SparkSession, numbers: str, data_dir: str
) -> DataFrame:
    """Erase subscribers from ``data_dir``, given the path to a Parquet table of ``msisdn``."""
    return erase_and_account(spark.read.parquet(numbers), data_dir)


@self_cleaning
def erase_and_account(listed: DataFrame, folder: str) -> DataFrame:
    """Erase each ``msisdn`` in ``listed`` from the profile, update, event and voucher tables.

    Returns this run's erased and retained row and subscriber counts per table and date.
    """
    spark = listed.sparkSession
    listed = materialize_as_table(listed.select("msisdn").distinct())
    summaries = []
    for name in _DATED_BY:
        _commit_rewrite(spark, table_path(folder, name))
        matched = _count_rows_by_subscriber(spark, folder, name).join(
            listed, "msisdn", "left_semi"
        )
        erased = materialize_as_table(_aggregate_totals(matched, "erased"))
        erase_from_table(spark, table_path(folder, name), listed)
        retained = _aggregate_totals(
            _count_rows_by_subscriber(spark, folder, name), "kept"
        )
        summaries.append(erased.unionByName(retained, allowMissingColumns=True))
    count_cols = [
        f"{status}_{unit}"
        for unit in ("rows", "subscribers")
        for status in ("erased", "kept")
    ]
    sums = (zeroifnull(F.sum(name)).alias(name) for name in count_cols)
    return reduce(DataFrame.union, summaries).groupBy(*_ACCOUNT).agg(*sums)


def _list_partitions(spark: SparkSession, path: str) -> list[str]:
    """List a table's leaf partition directories, or its root if it is unpartitioned."""
    subdirs = (f"{path}/{name}" for name in list_folder(spark, path) if "=" in name)
    return [leaf for folder in subdirs for leaf in _list_partitions(spark, folder)] or [
        path
    ]


def _staging_path(path: str) -> str:
    return f"{path.rstrip('/')}.erasure"


def _commit_rewrite(spark: SparkSession, path: str) -> None:
    """Overwrite any pending partition with its staged rows, then clear the staging data."""
    if not exists(spark, staging := _staging_path(path)):
        return
    if pending := read_text_file(spark, f"{staging}/pending"):
        manifest = json.loads(pending)
        replace_table(spark.read.parquet(f"{staging}/rows"), manifest["folder"])
        for marker in manifest["marks"]:
            write_text_file(spark, f"{manifest['folder']}/{marker}", "")
        write_text_file(spark, f"{staging}/pending", "")
    replace_table(spark.range(0), f"{staging}/rows")


def _count_rows_by_subscriber(spark: SparkSession, folder: str, name: str) -> DataFrame:
    date = utc_date(_DATED_BY[name] or lit(None).cast("timestamp")).alias("record_date")
    df = read_table(spark, folder, name)
    return df.groupBy(lit(name).alias("table_name"), date, "msisdn").count()


def _aggregate_totals(subscriber_counts: DataFrame, status: str) -> DataFrame:
    return subscriber_counts.groupBy(*_ACCOUNT).agg(
        F.sum("count").alias(f"{status}_rows"),
        count(blank_to_null("msisdn")).alias(f"{status}_subscribers"),
    )

"""Load the CRM and domain catalog dimensions from CSV files.

These loads are insert-only: unlike an upsert, they never update existing rows, and each new key
takes its first row in the file. Reloading the same files is therefore idempotent.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    current_timestamp,
    isnull,
    lit,
    struct,
    when,
)

from offerlake.functions.demographics import known_gender
from offerlake.functions.text import (
    blank_to_null,
    ignoring_case_and_accents,
    is_non_empty,
    parse_whole_number,
)
from offerlake.operators.joins import join_skewed
from offerlake.operators.ranking import first_row_per_key
from offerlake.schemas import TABLES
from offerlake.sources.csv_files import read_csv_cells
from offerlake.sources.keyed_table import KeyedTable
from offerlake.sources.lake import (
    append_rows,
    copy_tables,
    read_or_empty,
    read_table,
    replace_table,
    table_path,
)
from offerlake.sources.tables import Tables, open_tables
from offerlake.workspace import resolve_output_folder

_DIMENSION_TABLES = ("crm_data", "domain_data", "ads_config", "store_target_domains")
_BRONZE_COLUMNS = {**TABLES["domain_data"], "ts": "timestamp"}


def cast_profiles(raw_df: DataFrame) -> DataFrame:
    """Cast raw CRM fields to the profile schema. Invalid values become null."""
    return raw_df.withColumns(
        {
            "age": parse_whole_number("age"),
            "gender": known_gender("gender"),
            "address": blank_to_null("address"),
        }
    )


def get_new_records(
    df: DataFrame,
    existing: DataFrame,
    key: str,
    normalize_key: Callable[[str], Column] = col,
) -> DataFrame:
    """Return the row with the lowest ``row_seq`` for each key not in ``existing``."""
    deduped = first_row_per_key(
        df.withColumn("_key", normalize_key(key)), ["_key"], ["row_seq"]
    )
    existing_keys = existing.select(normalize_key(key).alias("_key"))
    return deduped.join(existing_keys, "_key", "left_anti").drop("_key")


def quarantine_missing_keys(
    df: DataFrame, key: str, folder: str, table: str
) -> DataFrame:
    """Return rows with a key. Overwrite ``<table>_rejected`` with the rest, adding a ``reason``."""
    reason = lit(f"missing_{key}")
    if "unread_line" in df.columns:
        reason = when(isnull("unread_line"), reason).otherwise("unclosed_quote")
    rejected = df.filter(~is_non_empty(key)).withColumn("reason", reason)
    replace_table(rejected, table_path(folder, f"{table}_rejected"))
    return df.filter(is_non_empty(key))


def insert_if_absent(df: DataFrame, key: str, tables: Tables, table: str) -> None:
    """Append the first row for each new key to a table in the data model."""
    tables.append(get_new_records(df, tables.read(table), key), table)


def load_dimension_files(
    spark: SparkSession,
    crm_csv: str,
    catalog_csv: str,
    data_dir: str,
    *,
    dimensions: str | None = None,
) -> DataFrame:
    """Load CRM and catalog CSV files into the tables in ``data_dir``, creating missing tables.

    If ``dimensions`` (a JDBC URL or another folder) is set, the tables are stored there and only
    rejected rows go to ``data_dir``. Returns the union of both tables, tagged with ``table_name``.
    """
    tables = open_tables(spark, dimensions or data_dir)
    tables.ensure(*_DIMENSION_TABLES)
    crm = read_csv_cells(spark, crm_csv, list(TABLES["crm_data"]))
    crm = quarantine_missing_keys(crm, "msisdn", data_dir, "crm_data")
    insert_if_absent(cast_profiles(crm), "msisdn", tables, "crm_data")
    catalog = read_csv_cells(spark, catalog_csv, list(TABLES["domain_data"]))
    catalog = quarantine_missing_keys(catalog, "domain", data_dir, "domain_data")
    insert_if_absent(catalog, "domain", tables, "domain_data")

    def read_with_table_name(table: str, key: str) -> DataFrame:
        df = tables.read(table).withColumnRenamed(key, "record_key")
        return df.select(lit(table).alias("table_name"), "*")

    return read_with_table_name("crm_data", "msisdn").unionByName(
        read_with_table_name("domain_data", "domain"), allowMissingColumns=True
    )


def bronze_domains(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the bronze catalog table in ``folder``, which has one version per load."""
    path = table_path(folder, "bronze_domains")
    return KeyedTable(spark, path, _BRONZE_COLUMNS, "load_no", ["domain"])


def ingest_catalog_files(
    spark: SparkSession, catalog_csv: str, output_dir: str
) -> DataFrame:
    """Overwrite the bronze catalog from CSV files, with one row per domain and a load timestamp.

    Deduplication keeps the category that sorts first, so the result is independent of file order.
    """
    catalog = read_csv_cells(spark, catalog_csv, list(TABLES["domain_data"]))
    catalog = quarantine_missing_keys(catalog, "domain", output_dir, "bronze_domains")
    bronze = bronze_domains(spark, output_dir)
    load_no = max(bronze.list_versions(), default=0) + 1
    timestamped = catalog.withColumn("ts", current_timestamp())
    bronze.overwrite(timestamped, load_no, prefer=[asc_nulls_last("category")])
    return bronze.read_version(load_no)


def load_catalog_ignoring_case(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run an insert-only catalog load with case- and accent-insensitive keys.

    The table in ``output_dir`` starts as a copy of ``domain_data``; new rows keep ``row_seq``.
    """
    folder = resolve_output_folder(spark, output_dir)
    copy_tables(spark, data_dir, folder, "domain_data")
    incoming = read_table(spark, data_dir, "domain_rows")
    incoming = quarantine_missing_keys(incoming, "domain", folder, "domain_data")
    incoming = incoming.select(
        "domain", blank_to_null("category").alias("category"), "row_seq"
    )
    existing = read_table(spark, folder, "domain_data")
    path = table_path(folder, "domain_data")
    append_rows(
        get_new_records(incoming, existing, "domain", ignoring_case_and_accents), path
    )
    return read_or_empty(spark, path, dict(incoming.dtypes))


def crm_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of each source row in an insert-only CRM load, including skipped rows."""
    attrs = struct(
        *(blank_to_null(name).alias(name) for name in ("age", "gender", "address"))
    )
    rows = read_table(spark, data_dir, "crm_rows").select(
        "row_seq", "msisdn", attrs.alias("cells")
    )
    stored = read_table(spark, data_dir, "crm_data").select(
        "msisdn", lit(True).alias("stored")
    )
    first_rows = (
        first_row_per_key(rows.filter(is_non_empty("msisdn")), ["msisdn"], ["row_seq"])
        .withColumnsRenamed({"row_seq": "first_row_seq", "cells": "first_cells"})
        .join(stored, "msisdn", "left")
    )
    outcome = (
        when(~is_non_empty("msisdn"), "no_key")
        .when(col("stored"), "already_stored")
        .when(col("row_seq") > col("first_row_seq"), "repeat")
        .otherwise("inserted")
    )
    return join_skewed(
        rows, first_rows, ["msisdn"], "left", spread_by="row_seq"
    ).select(
        "row_seq",
        "msisdn",
        outcome.alias("outcome"),
        "first_row_seq",
        (col("cells") != col("first_cells")).alias("differs"),
    )

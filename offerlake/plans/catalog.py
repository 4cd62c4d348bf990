"""The domain catalog, stored as a keyed table with one version per batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc_nulls_last,
    lag,
    struct,
)

from offerlake.functions.text import is_non_empty
from offerlake.schemas import TABLES
from offerlake.sources.keyed_table import KeyedTable, VersionedTable, deliveries
from offerlake.sources.lake import read_table, table_path
from offerlake.workspace import resolve_output_folder

_ENTRY_COLUMNS = {**TABLES["domain_data"], "listed_at": "timestamp"}


class CatalogTable(KeyedTable):
    """Versioned catalog table in ``folder``, keyed by the exact domain string."""

    def __init__(self, spark: SparkSession, folder: str):
        path = table_path(folder, "catalog")
        super().__init__(spark, path, _ENTRY_COLUMNS, "batch_no", ["domain"])
        self.rejected = VersionedTable(
            spark,
            table_path(folder, "catalog_rejected"),
            {"row_seq": "bigint", **_ENTRY_COLUMNS},
            "batch_no",
        )

    def apply(self, batch_df: DataFrame, batch_no: int, *, full: bool = False) -> None:
        """Write the latest record per domain in a batch and quarantine rows without a domain.

        A ``full`` batch overwrites the catalog; all other batches are upserted.
        """
        self.rejected.write(batch_df.filter(~is_non_empty("domain")), batch_no)
        dedup_order = [desc_nulls_last("listed_at"), asc_nulls_last("category")]
        store = self.overwrite if full else self.upsert
        store(batch_df.filter(is_non_empty("domain")), batch_no, prefer=dedup_order)

    def delivered_batches(self) -> list[int]:
        """Return all batch numbers in order, including batches with no valid rows."""
        return sorted({*self.list_versions(), *self.rejected.list_versions()})

    def describe_versions(self) -> DataFrame:
        """Count the inserted, recategorized and unchanged rows written by each version."""
        domain_window = Window.partitionBy("domain").orderBy("batch_no")
        previous = col("before")
        same_category = previous["category"].eqNullSafe(col("category"))
        counts_df = (
            self.history()
            .withColumn("before", lag(struct("category")).over(domain_window))
            .groupBy("batch_no")
            .agg(
                count("*").alias("written"),
                count_if(previous.isNull()).alias("inserted"),
                count_if(previous.isNotNull() & ~same_category).alias("recategorized"),
                count_if(previous.isNotNull() & same_category).alias("unchanged"),
            )
        )
        # An unpartitioned window is safe here because there is only one row per version.
        version_window = Window.orderBy("batch_no")
        return counts_df.select(
            "batch_no",
            lag("batch_no").over(version_window).alias("previous_batch_no"),
            *counts_df.columns[1:],
            F.sum("inserted").over(version_window).alias("table_rows"),
        )


def load_catalog_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    full_batches: Sequence[int] = (),
) -> CatalogTable:
    """Apply all ``domain_rows`` batches in order to the catalog in ``output_dir``."""
    catalog = CatalogTable(spark, resolve_output_folder(spark, output_dir))
    for batch_no, batch_df in deliveries(
        read_table(spark, data_dir, "domain_rows"), "batch_no"
    ):
        catalog.apply(batch_df, batch_no, full=batch_no in full_batches)
    return catalog


def catalog_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each catalog batch and return the current row for each domain."""
    return load_catalog_batches(spark, data_dir, output_dir).read_snapshot()


def catalog_read_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    after_batch: int = 2,
) -> DataFrame:
    """Load the catalog and incrementally read the rows written after ``after_batch``."""
    return load_catalog_batches(spark, data_dir, output_dir).read_incremental(
        after_batch
    )


def catalog_as_of(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_no: int = 2,
) -> DataFrame:
    """Time travel to ``batch_no`` and join each domain's row with its current category."""
    catalog = load_catalog_batches(spark, data_dir, output_dir)
    current_df = catalog.read_snapshot().select(
        "domain", col("category").alias("current_category")
    )
    return catalog.read_as_of(batch_no).join(current_df, "domain")


def catalog_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the change counts and resulting table row count for each catalog version."""
    return load_catalog_batches(spark, data_dir, output_dir).describe_versions()


def overwrite_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    full_batches: Sequence[int] = (3,),
) -> DataFrame:
    """Return a snapshot of every catalog version, with full batches dropping domains they omit."""
    catalog = load_catalog_batches(spark, data_dir, output_dir, full_batches)
    return catalog.read_as_of_each(catalog.delivered_batches(), "version")

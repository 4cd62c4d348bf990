"""Subscriber profile history (SCD Type 2), with one row per validity period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, lit, struct

from offerlake.operators.joins import join_skewed
from offerlake.operators.ranking import first_row_per_key
from offerlake.operators.sequences import with_preceding_aggregates
from offerlake.schemas import TABLES
from offerlake.sources.keyed_table import KeyedTable, VersionedTable, deliveries
from offerlake.sources.lake import copy_tables, read_table, table_path
from offerlake.workspace import materialize_as_table, resolve_output_folder

_UPDATE_COLUMNS = {
    **TABLES["crm_data"],
    "updated_at": "timestamp",
    "update_id": "bigint",
}
_PERIOD_COLUMNS = {
    "msisdn": "string",
    "period_no": "int",
    **TABLES["crm_data"],
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    "update_id": "bigint",
}
_PERIOD_KEY = ["msisdn", "period_no"]


class ProfileHistory:
    """The profile history table in ``folder``, seeded from that folder's ``crm_data``.

    A late-arriving update can split or merge periods, or make an earlier no-op update take effect.
    All updates are therefore retained, and each batch rebuilds only its own subscribers' periods.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._initial = read_table(spark, folder, "crm_data")
        updates_path, periods_path = (
            table_path(folder, name) for name in ("history_edits", "profile_history")
        )
        self._edits = VersionedTable(spark, updates_path, _UPDATE_COLUMNS, "batch_no")
        columns = {**_PERIOD_COLUMNS, "withdrawn": "boolean"}
        self._periods = KeyedTable(
            spark, periods_path, columns, "batch_no", _PERIOD_KEY
        )

    def apply(self, updates: DataFrame, batch_no: int) -> None:
        """Apply one batch of updates to the history. This operation is idempotent."""
        self._edits.write(updates, batch_no)
        affected_msisdns = materialize_as_table(updates.select("msisdn").distinct())
        all_updates = (
            self._edits.history().filter(col("batch_no") <= batch_no).drop("batch_no")
        )
        periods = build_profile_periods(
            self._initial.join(affected_msisdns, "msisdn", "left_semi"),
            join_skewed(
                all_updates,
                affected_msisdns,
                ["msisdn"],
                "left_semi",
                spread_by="update_id",
            ),
        )
        existing_keys = self._periods.live_rows(batch_no - 1).select(*_PERIOD_KEY)
        existing_keys = join_skewed(
            existing_keys,
            affected_msisdns,
            ["msisdn"],
            "left_semi",
            spread_by="period_no",
        )
        tombstones = existing_keys.subtract(periods.select(*_PERIOD_KEY)).withColumn(
            "withdrawn", lit(True)
        )
        self._periods.upsert(
            periods.unionByName(tombstones, allowMissingColumns=True), batch_no
        )

    def read(self) -> DataFrame:
        """Return all validity periods. A profile with no updates has one unbounded period."""
        updated = self._periods.read_snapshot().filter(isnull("withdrawn"))
        initial_periods = self._initial.withColumn("period_no", lit(1))
        unchanged = initial_periods.join(updated, _PERIOD_KEY, "left_anti")
        return updated.unionByName(unchanged, allowMissingColumns=True).select(
            *_PERIOD_COLUMNS
        )


def build_profile_periods(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """Build numbered validity periods in which a subscriber's age, gender and address are constant.

    For updates with the same timestamp, keep the highest ``update_id``. ``valid_to`` is exclusive.
    """
    deduplicated = first_row_per_key(
        updates, ["msisdn", "updated_at"], [desc("update_id")]
    )
    timeline = deduplicated.withColumnRenamed("updated_at", "valid_from").unionByName(
        profiles, allowMissingColumns=True
    )
    attributes = struct("age", "gender", "address")
    with_previous = with_preceding_aggregates(
        timeline, ["msisdn"], ["valid_from"], latest={"before": attributes}
    )
    changed_rows = with_previous.filter(~col("before").eqNullSafe(attributes))
    changes = materialize_as_table(changed_rows.drop("before"))
    indexed = with_preceding_aggregates(
        changes, ["msisdn"], ["valid_from"], totals={"earlier": lit(1)}
    )
    preceding_count = col("earlier").cast("int")
    period_ends = indexed.select("msisdn", preceding_count, "valid_from").toDF(
        *_PERIOD_KEY, "valid_to"
    )
    return (
        indexed.withColumn("period_no", preceding_count + 1)
        .join(period_ends, _PERIOD_KEY, "left")
        .drop("earlier")
    )


def build_profile_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the profile history table by applying the CRM update batches in order."""
    folder = resolve_output_folder(spark, output_dir)
    copy_tables(spark, data_dir, folder, "crm_data")
    history = ProfileHistory(spark, folder)
    for batch_no, updates in deliveries(
        read_table(spark, data_dir, "crm_updates"), "batch_no"
    ):
        history.apply(updates, batch_no)
    return history.read()

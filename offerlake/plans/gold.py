"""The gold table: top domains per category, upserted by a scheduled job, one version per run.

Upserts never delete rows, so a domain that drops out of the top ranks keeps its last row until
a run overwrites the table.

``run_daily_gold`` is the scheduler entry point. Jobs that take ``cutoffs`` backfill a new table
from a stored log, with one run up to each cutoff and a final run over the full log.
"""

import json
import logging
from collections.abc import Sequence
from contextlib import suppress
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, lit, struct, when

from offerlake.functions.clock import DAY, start_of_utc_day
from offerlake.operators.joins import join_null_safe
from offerlake.operators.ranking import head
from offerlake.plans.rankings import (
    COUNT_COLUMNS,
    CATEGORY_DOMAIN_KEY,
    RANKING_COLUMNS,
    compute_access_counts,
    rank_domains,
)
from offerlake.sources.increments import open_voucher_log, read_increment
from offerlake.sources.keyed_table import KeyedTable, VersionedTable
from offerlake.sources.lake import (
    empty_table,
    list_folder,
    read_text_file,
    table_path,
    write_text_file,
)
from offerlake.workspace import materialize, materialize_as_table, resolve_output_folder

logger = logging.getLogger(__name__)

RUN_CUTOFFS = (datetime(2024, 1, 11, tzinfo=UTC), datetime(2024, 1, 21, tzinfo=UTC))
PREVIEW_ROWS = 50

_DOMAIN_FIRST_COLUMNS = ("domain", "new_category", "access_count", "rank")
_COMPARISON_COLUMNS = {
    "version_count": "int",
    "begin_version": "int",
    "full_count": "bigint",
    "incremental_count": "bigint",
}


class TooFewVersions(LookupError):
    """Raised when comparing reads on a table with fewer than two versions."""


class GoldTable(KeyedTable):
    """Gold table in ``folder``, keyed by domain, or by (category, domain) if ``by_pair`` is set."""

    def __init__(self, spark: SparkSession, folder: str, *, by_pair: bool = False):
        name, keys = (
            ("gold_by_pair", CATEGORY_DOMAIN_KEY) if by_pair else ("gold", ["domain"])
        )
        super().__init__(
            spark, table_path(folder, name), RANKING_COLUMNS, "run_no", keys
        )

        def open_auxiliary_table(
            suffix: str, columns: dict[str, str]
        ) -> VersionedTable:
            return VersionedTable(
                spark, table_path(folder, f"{name}_{suffix}"), columns, "run_no"
            )

        self.rejected = open_auxiliary_table("rejected", RANKING_COLUMNS)
        self.leaders = open_auxiliary_table("leaders", RANKING_COLUMNS)
        counts_path = table_path(folder, f"{name}_counts")
        self.counts = KeyedTable(
            spark, counts_path, COUNT_COLUMNS, "run_no", CATEGORY_DOMAIN_KEY
        )
        self._bookmarks = f"{folder}/{name}_bookmarks"

    def refresh(
        self,
        log: str,
        run_no: int,
        cutoff: datetime | None = None,
        *,
        overwrite: bool = False,
    ) -> None:
        """Recompute the top domains from the log and write them as version ``run_no``.

        ``log`` is a Parquet table or a JDBC URL. If ``cutoff`` is set, only earlier rows are read.
        Set ``overwrite`` to drop stale rows.
        """
        counts_df = compute_access_counts(open_voucher_log(self.spark, log, cutoff))
        self._publish(materialize(rank_domains(counts_df)), run_no, overwrite)

    def refresh_incrementally(
        self,
        log: str,
        run_no: int,
        cutoff: datetime | None = None,
        *,
        overwrite: bool = False,
    ) -> None:
        """Like ``refresh``, but read only unprocessed rows, including late-arriving ones.

        Only changed counts are written. Counts never decrease, so it is enough to rank the changed
        pairs together with the previous top domains. Each run commits its bookmark last, and only
        committed runs are used as a base, so reruns and failed runs never double-count.
        """
        runs = sorted(map(int, list_folder(self.spark, self._bookmarks)))
        if runs and run_no < runs[-1]:
            # Later runs depend on this run's counts, so use a full refresh to leave them unchanged.
            self.refresh(log, run_no, cutoff, overwrite=overwrite)
            return
        write_text_file(self.spark, f"{self._bookmarks}/{run_no}", "")
        base_run, bookmark = self._last_finished(runs)
        increment = read_increment(self.spark, log, bookmark, cutoff)
        delta_df = compute_access_counts(increment.rows)
        if increment.from_start:
            self.counts.overwrite(delta_df, run_no)
            candidates_df = self.counts.read_version(run_no)
        else:
            self.counts.upsert(
                self._added_to_stored(materialize_as_table(delta_df), base_run), run_no
            )
            previous_top_df = self.leaders.read_version(base_run).drop("rank")
            candidates_df = _max_access_counts(
                self.counts.read_version(run_no).union(previous_top_df)
            )
        self.leaders.write(rank_domains(candidates_df), run_no)
        self._publish(self.leaders.read_version(run_no), run_no, overwrite)
        write_text_file(
            self.spark, f"{self._bookmarks}/{run_no}", json.dumps(increment.bookmark)
        )

    def preview(self, rows: int = PREVIEW_ROWS) -> DataFrame:
        """Return the first rows of the current snapshot, ordered by category and rank."""
        snapshot_df = self.read_snapshot().select(*RANKING_COLUMNS)
        return head(snapshot_df, ["new_category", "rank", "domain"], rows)

    def changes_after(self, run_no: int) -> DataFrame:
        """Return rows written after ``run_no``, with ``change`` set to new, changed or same."""
        row_struct = struct(*RANKING_COLUMNS)
        previous_df = self.read_as_of(run_no).select(
            *self.keys, row_struct.alias("before")
        )
        change_type = (
            when(col("before").isNull(), "new")
            .when(col("before") == row_struct, "same")
            .otherwise("changed")
        )
        joined_df = join_null_safe(
            self.read_incremental(run_no), previous_df, self.keys, "left"
        )
        return joined_df.select(*_DOMAIN_FIRST_COLUMNS, change_type.alias("change"))

    def compare_reads(self) -> DataFrame:
        """Return one row with the full row count and the count since the second-latest version."""
        versions = self.list_versions()
        if len(versions) < 2:
            raise TooFewVersions(
                f"{self.path} has {len(versions)} of the two versions needed."
            )
        begin_version = versions[-2]
        row_counts = (
            self.read_snapshot().count(),
            self.read_incremental(begin_version).count(),
        )
        fields = zip(
            (len(versions), begin_version, *row_counts), _COMPARISON_COLUMNS.items()
        )
        return self.spark.range(1).select(
            *(
                lit(value).cast(data_type).alias(name)
                for value, (name, data_type) in fields
            )
        )

    def _last_finished(self, runs: list[int]) -> tuple[int | None, dict]:
        """Return the latest committed run and its bookmark, or ``(None, {})`` if there is none."""
        for run_no in reversed(runs):
            with suppress(json.JSONDecodeError):
                return run_no, json.loads(
                    read_text_file(self.spark, f"{self._bookmarks}/{run_no}")
                )
        return None, {}

    def _added_to_stored(self, delta_df: DataFrame, run_no: int) -> DataFrame:
        """Return updated totals for the (category, domain) pairs in ``delta_df``.

        Stored counts for other pairs are filtered out at scan time.
        """
        stored_df = _max_access_counts(
            join_null_safe(
                self.counts.live_rows(run_no),
                delta_df,
                CATEGORY_DOMAIN_KEY,
                "left_semi",
            )
        )
        return (
            delta_df.union(stored_df)
            .groupBy(*CATEGORY_DOMAIN_KEY)
            .agg(F.sum("access_count").alias("access_count"))
        )

    def _publish(self, ranking_df: DataFrame, run_no: int, overwrite: bool) -> None:
        has_domain = col("domain").isNotNull()
        self.rejected.write(ranking_df.filter(~has_domain), run_no)
        dedup_order = [desc("access_count"), asc_nulls_last("new_category")]
        store = self.overwrite if overwrite else self.upsert
        store(ranking_df.filter(has_domain), run_no, prefer=dedup_order)


def _max_access_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy(*CATEGORY_DOMAIN_KEY).agg(
        F.max("access_count").alias("access_count")
    )


def run_daily_gold(
    spark: SparkSession,
    log: str,
    output_dir: str,
    run_date: date,
    *,
    by_pair: bool = False,
    incrementally: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Rank domains through the end of ``run_date`` (UTC), upsert them and preview the gold table.

    ``log`` is a Parquet table or a JDBC URL. The version is the date in YYYYMMDD format, so
    rerunning a date replaces its version. Set ``overwrite`` to drop domains that are no longer
    in the top ranks.
    """
    gold = GoldTable(spark, output_dir, by_pair=by_pair)
    refresh = gold.refresh_incrementally if incrementally else gold.refresh
    refresh(
        log,
        int(f"{run_date:%Y%m%d}"),
        start_of_utc_day(run_date + DAY),
        overwrite=overwrite,
    )
    return gold.preview()


def preview_gold(
    spark: SparkSession,
    output_dir: str,
    *,
    rows: int = PREVIEW_ROWS,
    by_pair: bool = False,
) -> DataFrame:
    """Return the first rows of an existing gold table, ordered by category and rank."""
    return GoldTable(spark, output_dir, by_pair=by_pair).preview(rows)


def count_gold_reads(
    spark: SparkSession, output_dir: str, *, by_pair: bool = False
) -> DataFrame:
    """Count an existing gold table's rows, both in full and since its second-latest version."""
    return GoldTable(spark, output_dir, by_pair=by_pair).compare_reads()


def run_gold_refreshes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    cutoffs: Sequence[datetime],
    *,
    by_pair: bool = False,
    incrementally: bool = False,
) -> GoldTable:
    """Backfill the gold table with one run per cutoff and a final run over the full log."""
    gold = GoldTable(spark, resolve_output_folder(spark, output_dir), by_pair=by_pair)
    refresh = gold.refresh_incrementally if incrementally else gold.refresh
    for run_no, cutoff in enumerate([*sorted(cutoffs), None], start=1):
        refresh(table_path(data_dir, "log_voucher"), run_no, cutoff)
    return gold


def refresh_gold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoffs: Sequence[datetime] = RUN_CUTOFFS,
) -> DataFrame:
    """Build the gold table with full refreshes and return its current snapshot.

    A domain that ranks in several categories keeps the one with the highest access count.
    """
    return (
        run_gold_refreshes(spark, data_dir, output_dir, cutoffs)
        .read_snapshot()
        .select(*_DOMAIN_FIRST_COLUMNS)
    )


def refresh_gold_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoffs: Sequence[datetime] = RUN_CUTOFFS,
) -> DataFrame:
    """Build the same table as ``refresh_gold``, reading only new log rows on each run."""
    gold = run_gold_refreshes(spark, data_dir, output_dir, cutoffs, incrementally=True)
    return gold.read_snapshot().select(*_DOMAIN_FIRST_COLUMNS, "run_no")


def refresh_gold_by_pair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoffs: Sequence[datetime] = RUN_CUTOFFS,
) -> DataFrame:
    """Build the gold table keyed by (category, domain) and return it with stale rows flagged."""
    gold = run_gold_refreshes(spark, data_dir, output_dir, cutoffs, by_pair=True)
    return gold.read_snapshot().withColumn("stale", col("run_no") <= len(cutoffs))


def view_top_domains(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoffs: Sequence[datetime] = RUN_CUTOFFS,
    rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Build the gold table and return its first rows, ordered by category and rank."""
    return run_gold_refreshes(spark, data_dir, output_dir, cutoffs).preview(rows)


def gold_read_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoffs: Sequence[datetime] = RUN_CUTOFFS,
    after_run: int = 2,
) -> DataFrame:
    """Return the gold rows written after ``after_run``, labeled as new, changed or same."""
    return run_gold_refreshes(spark, data_dir, output_dir, cutoffs).changes_after(
        after_run
    )


def gold_as_of(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoffs: Sequence[datetime] = RUN_CUTOFFS,
    run_no: int = 2,
) -> DataFrame:
    """Time travel to ``run_no`` and return the gold table snapshot at that version."""
    gold = run_gold_refreshes(spark, data_dir, output_dir, cutoffs)
    return gold.read_as_of(run_no).select(*_DOMAIN_FIRST_COLUMNS, "run_no")


def compare_gold_reads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoffs: Sequence[datetime] = RUN_CUTOFFS,
) -> DataFrame:
    """Compare the row counts of a full read and an incremental read of the gold table.

    Log an error and return an empty DataFrame if the table has fewer than two versions.
    """
    try:
        return run_gold_refreshes(spark, data_dir, output_dir, cutoffs).compare_reads()
    except TooFewVersions as error:
        logger.error("Cannot compare reads: %s", error)
        return empty_table(spark, _COMPARISON_COLUMNS)

"""Tests for the gold table and daily summary against hand-calculated expected results."""

import os
from datetime import date

import pytest
from pyspark.sql.functions import col

from offerlake.plans.dashboard import voucher_summary
from offerlake.plans.gold import (
    GoldTable,
    TooFewVersions,
    compare_gold_reads,
    preview_gold,
    run_daily_gold,
)
from offerlake.sources.lake import append_rows, read_table, replace_table, table_path
from tests.support import at, to_sorted_tuples, write_tables

FIRST_DAY_COUNTS = {
    "Fashion": {"a": 9, "b": 7, "c": 7, "d": 5, "e": 4, "f": 4, "g": 1},
    "Sports": {"a": 3, "h": 2, None: 1},
}
SECOND_DAY_COUNTS = {"Fashion": {"g": 9}}
RANKS_AFTER_FIRST_DAY = dict(a=1, b=2, c=2, d=4, e=5, f=5, h=2)
RANKS_AFTER_SECOND_DAY = dict(g=1, a=2, b=3, c=3, d=5, e=5, f=5, h=2)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    rows = [
        {"new_category": category, "domain": domain, "created_at": at(day, hours=23)}
        for day, categories in enumerate([FIRST_DAY_COUNTS, SECOND_DAY_COUNTS], start=1)
        for category, counts in categories.items()
        for domain, count in counts.items()
        for _ in range(count)
    ]
    log_rows = [{"id": row_id, **row} for row_id, row in enumerate(rows)]
    return write_tables(tmp_path_factory.mktemp("gold"), log_voucher=log_rows)


@pytest.fixture
def log(spark, tables):
    return read_table(spark, tables, "log_voucher")


def get_domain_ranks(df):
    return dict(to_sorted_tuples(df, "domain", "rank"))


@pytest.mark.parametrize("incrementally", [False, True])
def test_daily_runs_are_versioned_and_idempotent(
    spark, tables, tmp_path, incrementally
):
    path = table_path(tables, "log_voucher")
    for day in (1, 2, 2):
        run_daily_gold(
            spark, path, str(tmp_path), date(2024, 1, day), incrementally=incrementally
        )
    gold = GoldTable(spark, str(tmp_path))
    assert get_domain_ranks(gold.read_as_of(20240101)) == RANKS_AFTER_FIRST_DAY
    assert get_domain_ranks(gold.read_snapshot()) == RANKS_AFTER_SECOND_DAY
    assert to_sorted_tuples(gold.preview(2)) == [
        (1, "Fashion", "g", 10, 1),
        (2, "Fashion", "a", 9, 2),
    ]
    changes = dict(to_sorted_tuples(gold.changes_after(20240101), "domain", "change"))
    assert changes == {**dict.fromkeys("abcd", "changed"), "g": "new", "h": "same"}
    assert to_sorted_tuples(gold.compare_reads()) == [(2, 20240101, 8, 6)]
    assert to_sorted_tuples(gold.rejected.read_version(20240102)) == [
        ("Sports", None, 1, 3)
    ]


def test_incremental_refresh_reads_only_new_files_and_writes_only_changes(
    spark, log, tmp_path
):
    path = tmp_path / "the log"
    is_first_day = col("created_at") < at(2)
    gold = GoldTable(spark, str(tmp_path))
    append_rows(log.filter(is_first_day), str(path))
    gold.refresh_incrementally(str(path), 1, at(2))
    for file in path.glob("*.parquet"):
        # Corrupt the file so rereading it fails. Preserve size and mtime so it appears unchanged.
        file_stat = file.stat()
        file.write_bytes(bytes(file_stat.st_size))
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    gold.refresh_incrementally(str(path), 2, at(2))
    append_rows(log.filter(~is_first_day), str(path))
    gold.refresh_incrementally(str(path), 3)
    assert get_domain_ranks(gold.read_snapshot()) == RANKS_AFTER_SECOND_DAY
    assert to_sorted_tuples(gold.counts.read_version(3)) == [("Fashion", "g", 10)]


@pytest.mark.parametrize("kept_in", ["lake", "database"])
def test_counts_late_arriving_and_same_timestamp_rows(
    spark, log, database, tmp_path, kept_in
):
    log_location = database.url if kept_in == "database" else str(tmp_path / "log")
    for day, predicate in enumerate(
        ["id < 20", "id BETWEEN 20 AND 47", "id > 47"], start=1
    ):
        if kept_in == "database":
            database.append(log.filter(predicate), "log_voucher")
        else:
            append_rows(log.filter(predicate), log_location)
        gold = GoldTable(spark, str(tmp_path), by_pair=True)
        gold.refresh_incrementally(log_location, day, at(2) if day < 3 else None)
    expected_df = log.groupBy("new_category", "domain").count()
    assert to_sorted_tuples(
        gold.counts.read_snapshot().drop("run_no")
    ) == to_sorted_tuples(expected_df)
    assert to_sorted_tuples(
        preview_gold(spark, str(tmp_path), rows=1, by_pair=True), "domain"
    ) == [("g",)]


def test_overwritten_log_triggers_full_recount(spark, log, tmp_path):
    path = str(tmp_path / "log")
    gold = GoldTable(spark, str(tmp_path))
    for run_no, df in enumerate([log, log.filter("domain = 'h'")], start=1):
        replace_table(df, path)
        gold.refresh_incrementally(path, run_no, overwrite=True)
    assert to_sorted_tuples(gold.read_snapshot()) == [("Sports", "h", 2, 1, 2)]


def test_refresh_after_partial_failure_does_not_double_count(
    spark, tables, tmp_path, monkeypatch
):
    def raise_disk_full(*args, **kwargs):
        raise OSError("disk full")

    path = table_path(tables, "log_voucher")
    gold = GoldTable(spark, str(tmp_path))
    gold.refresh_incrementally(path, 1, at(2))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(gold, "upsert", raise_disk_full)
        gold.refresh_incrementally(path, 2)
    gold.refresh_incrementally(path, 3)
    assert ("g", 10) in to_sorted_tuples(gold.read_snapshot(), "domain", "access_count")


def test_compare_reads_requires_at_least_two_versions(spark, tables, tmp_path, caplog):
    assert compare_gold_reads(spark, tables, str(tmp_path), cutoffs=[at(1)]).isEmpty()
    assert "Cannot compare" in caplog.text
    with pytest.raises(TooFewVersions):
        GoldTable(spark, str(tmp_path)).compare_reads()


def test_summary_rerun_overwrites_only_requested_date(spark, tables, tmp_path):
    corrected = [{"id": day, "store_id": 5, "created_at": at(day)} for day in (1, 2)]
    corrected = write_tables(tmp_path / "corrected", log_voucher=corrected)
    voucher_summary(spark, tables, str(tmp_path))
    summary_df = voucher_summary(
        spark, corrected, str(tmp_path), dates=[date(2024, 1, 2)]
    )
    assert to_sorted_tuples(summary_df, "log_date", "store_id", "vouchers") == [
        (date(2024, 1, 1), None, 43),
        (date(2024, 1, 2), 5, 1),
    ]


@pytest.mark.parametrize("dates", [[], [date(2024, 1, 2)]])
def test_summary_rerun_removes_dates_without_source_rows(
    spark, tables, tmp_path, dates
):
    first_day_dir = write_tables(
        tmp_path / "shorter", log_voucher=[{"id": 1, "created_at": at(1)}]
    )
    voucher_summary(spark, tables, str(tmp_path))
    summary_df = voucher_summary(spark, first_day_dir, str(tmp_path), dates=dates)
    assert to_sorted_tuples(summary_df, "log_date") == [(date(2024, 1, 1),)]

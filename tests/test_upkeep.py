"""Test campaign ingestion, profile history, erasure and the full pipeline on synthetic data."""

import pyarrow.parquet as pq
import pytest

from offerlake.plans import erasure
from offerlake.plans.campaign_intake import load_campaign_delivery
from offerlake.plans.profile_history import ProfileHistory
from offerlake.plans.profiles import ProfileTable
from offerlake.run_book import run_files_to_gold
from offerlake.sources.lake import copy_tables, read_table
from tests.support import at, create_df, stored, to_sorted_tuples, write_tables


def edit(update_id, batch_no, day, age, msisdn="01"):
    ids = {"update_id": update_id, "batch_no": batch_no}
    return {**ids, "msisdn": msisdn, "age": age, "updated_at": at(day)}


def read_stored_msisdns(data_dir):
    tables = (pq.ParquetFile(file).read() for file in data_dir.rglob("part-*.parquet"))
    return {row.get("msisdn") for table in tables for row in table.to_pylist()}


def test_campaign_load_assigns_new_ids_and_remaps_domains(spark, tmp_path):
    domain_rows = [
        (1, 30, "b"),
        (2, 4, "a"),
        (3, 4, "a"),
        (4, 4, ""),
        (5, 7, "lost"),
        (6, None, "lost"),
    ]
    delivery_dir = write_tables(
        tmp_path / "delivery",
        ads_config=[{"store_id": 30}, {"store_id": 4}],
        store_target_domains=[
            dict(zip(("id", "store_id", "domain"), row)) for row in domain_rows
        ],
    )
    seed_dir = write_tables(
        tmp_path / "tables",
        ads_config=[{"store_id": 7}],
        store_target_domains=[{"id": 50, "store_id": 7, "domain": "old"}],
    )
    copy_tables(spark, seed_dir, str(tmp_path), "ads_config", "store_target_domains")
    result_df = load_campaign_delivery(spark, delivery_dir, str(tmp_path))
    assert to_sorted_tuples(
        result_df, "store_id", "delivered_id", "pair_rows", "domains"
    ) == [
        (7, None, 1, ["old"]),
        (8, 4, 3, ["a"]),
        (9, 30, 1, ["b"]),
    ]
    pair_ids = to_sorted_tuples(stored(spark, tmp_path, "store_target_domains"), "id")
    assert pair_ids == [(pair_id,) for pair_id in range(50, 55)]
    rejected_df = stored(spark, tmp_path, "store_target_domains_rejected")
    assert to_sorted_tuples(rejected_df, "reason") == [
        ("missing_store_id",),
        ("unknown_store",),
    ]


def test_late_arriving_updates_split_and_merge_validity_periods(
    spark, any_scale, tmp_path
):
    updates = [
        edit(1, 1, 5, 20),
        edit(2, 1, 9, 22),
        edit(3, 2, 3, 21),
        edit(4, 3, 3, 20),
    ]
    profiles = [{"msisdn": "01", "age": 20}, {"msisdn": "02"}]
    data_dir = write_tables(tmp_path, crm_data=profiles, crm_updates=updates)
    history = ProfileHistory(spark, data_dir)
    updates_df = read_table(spark, data_dir, "crm_updates")

    def apply_batch_and_get_periods(batch_no):
        history.apply(updates_df.filter(f"batch_no = {batch_no}"), batch_no)
        columns = "msisdn", "period_no", "age", "valid_from", "valid_to"
        *updated_periods, unchanged_period = to_sorted_tuples(history.read(), *columns)
        assert unchanged_period == ("02", 1, None, None, None)
        return [period[2:] for period in updated_periods]

    two_periods = [(20, None, at(9)), (22, at(9), None)]
    assert apply_batch_and_get_periods(1) == two_periods
    assert apply_batch_and_get_periods(2) == [
        (20, None, at(3)),
        (21, at(3), at(5)),
        (20, at(5), at(9)),
        two_periods[1],
    ]
    assert (
        apply_batch_and_get_periods(3) == apply_batch_and_get_periods(2) == two_periods
    )


def test_erasure_removes_subscriber_from_all_versions_and_preserves_others(
    spark, tmp_path
):
    updates = [edit(1, 1, 1, 20), edit(2, 2, 2, 21), edit(3, 2, 2, 40, msisdn="02")]
    data_dir = write_tables(tmp_path, crm_updates=updates)
    profiles = ProfileTable(spark, data_dir)
    updates_df = read_table(spark, data_dir, "crm_updates")
    for batch_no in (1, 2):
        profiles.apply(updates_df.filter(f"batch_no = {batch_no}"), batch_no)
    profiles.compact_edits(3)
    erasure.erase_from_table(
        spark, profiles.edits.path, create_df(spark, [("01",)], "msisdn string")
    )
    assert read_stored_msisdns(tmp_path) == {"02"}
    assert to_sorted_tuples(
        profiles.edits.live_rows(), "msisdn", "age", "batch_no"
    ) == [("02", 40, 3)]


def test_interrupted_erasure_recovers_without_data_loss(spark, tmp_path, monkeypatch):
    lake_dir = tmp_path / "lake"
    erasure_list_path = str(tmp_path / "listed")
    create_df(spark, [("01",), (None,)], "msisdn string").write.parquet(
        erasure_list_path
    )
    write_tables(
        lake_dir,
        crm_data=[{"msisdn": "01"}, {"msisdn": "02"}],
        dpi_events=[
            {"event_id": n, "msisdn": msisdn, "received_at": at(day)}
            for n, (msisdn, day) in enumerate(
                [("01", 1), ("01", 2), ("02", 2), (None, 2)]
            )
        ],
    )
    replace_table = erasure.replace_table

    def crash_while_replacing(df, path):
        if path.endswith("dpi_events.parquet"):
            replace_table(df.limit(0), path)
            raise OSError("power cut")
        replace_table(df, path)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(erasure, "replace_table", crash_while_replacing)
        erasure.erase_listed_subscribers(spark, erasure_list_path, str(lake_dir))
    report_df = erasure.erase_listed_subscribers(
        spark, erasure_list_path, str(lake_dir)
    )
    assert to_sorted_tuples(report_df, "table_name", "kept_rows") == [
        ("crm_data", 1),
        ("dpi_events", 2),
    ]
    assert read_stored_msisdns(lake_dir) == {"02", None}
    files_before_rerun = set(lake_dir.glob("*.parquet/part-*"))
    erasure.erase_listed_subscribers(spark, erasure_list_path, str(lake_dir))
    assert set(lake_dir.glob("*.parquet/part-*")) == files_before_rerun


@pytest.mark.parametrize("kept_in, runs", [("lake", 2), ("database", 1)])
def test_pipeline_runs_from_raw_files_to_gold(spark, database, tmp_path, kept_in, runs):
    event_line = "007,0,0,a.example,Music\n"
    files = {
        "crm.csv": "msisdn,age,gender,address\n007,30,Male,\n007,99,,\nx,20,,\n",
        "catalog.csv": "domain,category\na.example,Music\n",
        "probe.csv": f"msisdn,latitude,longitude,domain,new_category\n{event_line}7{event_line}{event_line}",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    crm_path, catalog_path, probe_path = (str(tmp_path / name) for name in files)
    campaigns_dir = write_tables(
        tmp_path / "delivery",
        ads_config=[{"store_id": 70}, {"store_id": 80}],
        store_target_domains=[{"id": 1, "store_id": 80, "domain": "a.example"}],
    )
    lake_dir = tmp_path / "lake"
    dimensions_url = database.url if kept_in == "database" else None
    for _ in range(runs):
        inputs = crm_path, catalog_path, campaigns_dir, probe_path
        voucher_log_df = run_files_to_gold(
            spark, *inputs, str(lake_dir), dimensions=dimensions_url
        )
    expected_voucher = ("007", 30, "Music", "a.example", 2, 3, "Music", 2, 1)
    assert to_sorted_tuples(voucher_log_df) == [
        (2, *expected_voucher),
        (4, *expected_voucher),
    ]
    assert (lake_dir / "crm_data.parquet").exists() == (kept_in == "lake")

"""Tests for dimension loads, event publishing and campaign setup. All input is synthetic."""

import csv
import itertools
import json
from datetime import date

import pytest

from offerlake.plans import campaigns, catalog, dimensions, events
from offerlake.schemas import EVENT_FIELDS
from offerlake.sources.lake import read_table
from offerlake.sources.topics import FolderTopic
from tests.support import records, run_sql, stored, to_sorted_tuples, write_tables


def write_csv(path, rows):
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows(rows)
    return str(path)


def test_deduplication_prefers_existing_row_then_first_occurrence(spark, tmp_path):
    header = ("address", "gender", "extra", "age", "msisdn")
    address = ' 1 "A" St,\nback\\ '
    first_csv = write_csv(
        tmp_path / "first.csv", [header, (address, "Male", "x", "9", "007")]
    )
    rows = [
        header,
        ("", "", "", "2", "007"),
        ("", "male", "", "1.0", "7"),
        ("b", "", "", "5", "7"),
    ]
    second_csv = write_csv(tmp_path / "second.csv", [*rows, ("nobody", "", "", "", "")])
    domains = [("category", "domain"), ("", "a.example"), ("Music", "a.example")]
    domains = write_csv(tmp_path / "domains.csv", domains)
    lake_dir = tmp_path / "lake"

    for crm_csv in (first_csv, second_csv, second_csv):
        loaded_df = dimensions.load_dimension_files(
            spark, crm_csv, domains, str(lake_dir)
        )
    assert to_sorted_tuples(loaded_df) == [
        ("crm_data", "007", 9, "Male", address, None),
        ("crm_data", "7", 1, None, None, None),
        ("domain_data", "a.example", None, None, None, None),
    ]
    rejected_df = stored(spark, lake_dir, "crm_data_rejected")
    assert to_sorted_tuples(rejected_df, "address", "reason") == [
        ("nobody", "missing_msisdn")
    ]
    assert read_table(spark, str(lake_dir), "ads_config").isEmpty()


def test_bronze_load_overwrites_table(spark, tmp_path):
    old_csv = write_csv(
        tmp_path / "old.csv", [("domain", "category"), ("gone", "Music")]
    )
    rows = [
        ("domain", "category"),
        ("a", ""),
        ("a", "b"),
        ("a", "Z"),
        ("A", ""),
        ("", "Music"),
    ]
    dimensions.ingest_catalog_files(spark, old_csv, str(tmp_path))
    new_csv = write_csv(tmp_path / "new.csv", rows)
    bronze_df = dimensions.ingest_catalog_files(spark, new_csv, str(tmp_path))
    assert to_sorted_tuples(bronze_df, "domain", "category") == [
        ("A", None),
        ("a", "Z"),
    ]
    (load_time,) = {row["ts"] for row in records(bronze_df)}
    assert load_time is not None
    assert to_sorted_tuples(
        stored(spark, tmp_path, "bronze_domains_rejected"), "category"
    ) == [("Music",)]
    first_load_df = dimensions.bronze_domains(spark, str(tmp_path)).read_as_of(1)
    assert to_sorted_tuples(first_load_df, "domain") == [("gone",)]


def test_catalog_deduplication_ignores_only_case_and_accents(spark, tmp_path):
    domains = ["ΟΔΟΣ", "οδοσ", "οδός", "कुल", "कल", "กิน", "กน", "Việt", "vie\u0323t"]
    rows = [{"row_seq": n, "domain": domain} for n, domain in enumerate(domains)]
    loaded_df = dimensions.load_catalog_ignoring_case(
        spark, write_tables(tmp_path, domain_rows=rows)
    )
    assert to_sorted_tuples(loaded_df, "row_seq") == [
        (0,),
        (3,),
        (4,),
        (5,),
        (6,),
        (7,),
    ]


@pytest.mark.parametrize(
    "job",
    [
        dimensions.load_catalog_ignoring_case,
        catalog.overwrite_catalog,
        catalog.catalog_snapshot,
        events.build_silver_events,
        events.publish_events,
    ],
)
def test_job_is_idempotent(spark, awkward, tmp_path, job):
    assert to_sorted_tuples(job(spark, awkward, str(tmp_path))) == to_sorted_tuples(
        job(spark, awkward, str(tmp_path))
    )


@pytest.mark.parametrize(
    "job, side_table, expected",
    [
        (
            catalog.catalog_snapshot,
            "catalog_rejected",
            "SELECT row_seq FROM domain_rows WHERE coalesce(domain, '') = ''",
        ),
        (
            events.build_silver_events,
            "silver_rejected",
            "SELECT event_id FROM dpi_events WHERE coalesce(msisdn, '') = '' OR event_time IS NULL",
        ),
        (
            events.scan_event_csv,
            "rejected_lines",
            "SELECT line_id FROM dpi_csv_lines WHERE line_text LIKE '%never closed%'",
        ),
    ],
    ids=["catalog", "silver", "csv"],
)
def test_rejected_rows_are_written_to_side_table(
    spark, awkward, tmp_path, job, side_table, expected
):
    job(spark, awkward, str(tmp_path))
    rows = run_sql(expected, awkward)
    assert (
        to_sorted_tuples(stored(spark, tmp_path, side_table), *rows.column_names)
        == to_sorted_tuples(rows)
        != []
    )


def test_invalid_messages_are_quarantined_with_payload(spark, awkward, tmp_path):
    statuses = to_sorted_tuples(
        events.decode_events(spark, awkward, str(tmp_path)), "message_id", "status"
    )
    payloads = dict(
        to_sorted_tuples(
            run_sql("SELECT message_id, payload FROM dpi_messages", awkward)
        )
    )
    assert to_sorted_tuples(
        stored(spark, tmp_path, "quarantine"), "message_id", "status", "payload"
    ) == [
        (msg_id, status, payloads[msg_id])
        for msg_id, status in statuses
        if status.startswith("bad_")
    ]


def test_rebuilding_silver_date_preserves_other_dates(spark, awkward, tmp_path):
    first_date = date(2024, 1, 10)
    second_date = date(2024, 1, 20)
    for day in (first_date, second_date):
        silver_df = events.build_silver_events(
            spark, awkward, str(tmp_path), dates=[day]
        )
    assert set(to_sorted_tuples(silver_df, "event_date")) == {
        (first_date,),
        (second_date,),
    }


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_published_messages_match_csv_module(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    lines = run_sql(
        "SELECT file_name, line_id, line_text FROM dpi_csv_lines"
        " WHERE line_text <> '' AND line_text NOT LIKE '%never closed%'",
        input_dir,
    )
    expected = {}
    for file_name, file_lines in itertools.groupby(
        to_sorted_tuples(lines), key=lambda line: line[0]
    ):
        _, line_ids, line_texts = zip(*file_lines)
        for line_id, row in zip(line_ids[1:], csv.DictReader(line_texts)):
            row.pop(None, None)
            expected[line_id, file_name] = row

    messages = records(events.publish_events(spark, input_dir))
    assert len(messages) == len(expected)
    for message in messages:
        fields = expected[message["line_id"], message["file_name"]]
        assert json.loads(message["payload"]) == fields
        assert list(zip(message["field_names"], message["field_values"])) == sorted(
            fields.items()
        )


def test_event_fields_round_trip_through_json(spark, awkward):
    messages = to_sorted_tuples(
        events.encode_events(spark, awkward), "message_id", "payload"
    )
    fields = run_sql(
        f"SELECT {', '.join(EVENT_FIELDS)} FROM dpi_events ORDER BY event_id", awkward
    )
    assert [json.loads(payload) for _, payload in messages] == records(fields)


def test_publish_with_row_limit_sends_only_first_rows(spark, tmp_path):
    source_csv = write_csv(tmp_path / "probe.csv", [["n"], *([n] for n in range(20))])
    topic = str(tmp_path / "topic")
    events.publish_event_files(spark, source_csv, topic, str(tmp_path), first=2)
    assert to_sorted_tuples(FolderTopic(topic).read(spark), "payload") == [
        ('{"n":"0"}',),
        ('{"n":"1"}',),
    ]


def test_campaigns_are_assigned_domains_from_target_category(
    spark, awkward, any_scale, tmp_path
):
    catalog_rows = to_sorted_tuples(
        run_sql("SELECT DISTINCT category, domain FROM domain_rows", awkward)
    )
    rows = records(campaigns.assign_campaign_domains(spark, awkward, str(tmp_path)))
    for row in rows:
        candidates = {
            domain
            for category, domain in catalog_rows
            if domain and category and category == row["target_category"]
        }
        assert row["candidate_count"] == len(candidates)
        assert row["chosen_count"] == len(row["chosen"]) == min(3, len(candidates))
        assert row["chosen"] == sorted(candidates.intersection(row["chosen"]))
        assert row["target_domains"] == ",".join(row["chosen"])

    before_df, after_df = (
        read_table(spark, path, "ads_config") for path in (awkward, str(tmp_path))
    )
    assert len(rows) == before_df.count()
    assert (
        before_df.drop("target_domains")
        .exceptAll(after_df.drop("target_domains"))
        .isEmpty()
    )
    assignments = sorted((row["store_id"], row["target_domains"]) for row in rows)
    assert to_sorted_tuples(after_df, "store_id", "target_domains") == assignments


@pytest.mark.parametrize(
    "domains, drawn", [(["c", "a", "b", "a"], "abc"), (["a", "b", "b"], "")]
)
def test_lowest_store_ids_get_full_domain_sample_or_none(
    spark, tmp_path, domains, drawn
):
    input_dir = write_tables(
        tmp_path / "tables",
        ads_config=[{"store_id": store_id} for store_id in (60, 50, 40, 30, 20, 10)],
        domain_rows=[{"domain": domain} for domain in (*domains, "", None)],
        store_target_domains=[{"id": 7, "store_id": 10, "domain": "a"}],
    )
    pairs = itertools.product((10, 20, 30, 40, 50), drawn)
    expected = [(row_id, *pair) for row_id, pair in enumerate(pairs, start=8)]
    assert (
        to_sorted_tuples(
            campaigns.assign_store_target_domains(spark, input_dir, str(tmp_path))
        )
        == expected
    )
    target_domains_df = read_table(spark, str(tmp_path), "store_target_domains")
    assert to_sorted_tuples(target_domains_df) == [(7, 10, "a"), *expected]

"""Report tests with hand-computed expected results. Phone numbers and domains are synthetic."""

from datetime import date

from offerlake.plans import diagnostics, quality, rankings
from tests.support import at, get_physical_plan, to_sorted_tuples, write_tables


def with_sequential_ids(id_col, rows):
    return [{id_col: row_id, **row} for row_id, row in enumerate(rows)]


def test_access_counts_rank_all_domains(spark, tmp_path):
    vouchers = [
        {"new_category": "Music", "domain": domain} for domain in "aaabbccd"
    ] + [{}, {}]
    folder = write_tables(tmp_path, log_voucher=with_sequential_ids("id", vouchers))
    assert to_sorted_tuples(rankings.domain_access_counts(spark, folder)) == [
        (None, None, 2, 1),
        ("Music", "a", 3, 1),
        ("Music", "b", 2, 2),
        ("Music", "c", 2, 2),
        ("Music", "d", 1, 4),
    ]


def test_quality_report_counts_each_issue_type(spark, tmp_path):
    valid_event = {
        "msisdn": "01",
        "domain": "a",
        "new_category": "b",
        "latitude": "1",
        "longitude": "2",
    }
    valid_event |= {
        "province_id": "P",
        "event_time": at(hours=4),
        "received_at": at(hours=5),
    }
    overrides = [
        {},
        {"msisdn": "", "domain": None},
        {"msisdn": None, "new_category": ""},
        {"latitude": "N/A", "event_time": None},
        {"latitude": "91", "event_time": at(hours=6)},
        {"longitude": "inf", "event_time": at(hours=4, seconds=-1)},
        {"province_id": "", "received_at": at(2)},
    ]
    events = with_sequential_ids(
        "event_id", [valid_event | override for override in overrides]
    )
    folder = write_tables(tmp_path, dpi_events=events)
    assert to_sorted_tuples(quality.event_quality_report(spark, folder)) == [
        (date(2024, 1, 1), "P", 6, 2, 1, 1, 2, 1, 1, 1, 1),
        (date(2024, 1, 2), None, 1, 0, 0, 0, 0, 0, 0, 0, 1),
    ]


def test_msisdn_recovery_requires_unique_subscriber_match(spark, tmp_path):
    crm_msisdns = ["0911111111", "0922222222", "84922222222"]
    event_msisdns = [
        "+84911111111",
        "+84911111111",
        "911111111",
        "0911111111",
        "922222222",
        "1111",
        None,
    ]
    folder = write_tables(
        tmp_path,
        crm_data=[{"msisdn": msisdn} for msisdn in crm_msisdns],
        dpi_events=with_sequential_ids(
            "event_id", [{"msisdn": msisdn} for msisdn in event_msisdns]
        ),
    )
    assert to_sorted_tuples(quality.recoverable_subscribers(spark, folder)) == [
        ("+84911111111", "0911111111", 2),
        ("911111111", "0911111111", 1),
    ]


def test_near_miss_domains_are_reported_for_stores_without_exact_match(spark, tmp_path):
    visited_domains = [
        "a.example",
        "WWW.a.example",
        "WWW.a.example",
        " a.example",
        "m.a.example",
    ]
    targets = [(1, "a.example"), (2, "a.example"), (2, "WWW.a.example")]
    folder = write_tables(
        tmp_path,
        dpi_events=with_sequential_ids(
            "event_id", [{"domain": domain} for domain in visited_domains]
        ),
        store_target_domains=with_sequential_ids(
            "id", [{"store_id": s, "domain": d} for s, d in targets]
        ),
    )
    assert to_sorted_tuples(quality.near_miss_domains(spark, folder)) == [
        (1, " a.example", "a.example", 1),
        (1, "WWW.a.example", "a.example", 2),
        (2, " a.example", "WWW.a.example", 1),
    ]


def test_win_rates_report_top_competing_store(spark, tmp_path):
    age_ranges = {1: (18, 25), 2: (18, 40), 3: (18, 60), 4: (70, 80)}
    ages = {"01": 20, "02": 30, "03": 50}
    events = [
        {"msisdn": msisdn, "latitude": "0", "longitude": "0"}
        for msisdn in [*ages, "02"]
    ]
    folder = write_tables(
        tmp_path,
        ads_config=[
            {"store_id": n, "min_age": a, "max_age": b}
            for n, (a, b) in age_ranges.items()
        ],
        crm_data=[{"msisdn": msisdn, "age": age} for msisdn, age in ages.items()],
        dpi_events=with_sequential_ids("event_id", events),
    )
    assert to_sorted_tuples(diagnostics.campaign_win_rates(spark, folder)) == [
        (1, 1, 1, 1, None),
        (2, 3, 2, 2, 1),
        (3, 4, 3, 1, 2),
        (4, 0, 0, 0, None),
    ]


def test_audience_counts_distinct_subscribers(spark, any_scale, tmp_path):
    stores = [(1, "Music"), (2, "News"), (2, "News"), (3, None), (4, "Cars")]
    visits = [
        ("01", "Music"),
        ("01", "News"),
        ("01", "News"),
        ("01", None),
        ("02", "News"),
    ]
    visits += [("03", ""), (None, "Music"), ("", "Music")]
    coords = {"latitude": "0", "longitude": "0"}
    events = [
        {"msisdn": msisdn, "new_category": category, "domain": msisdn, **coords}
        for msisdn, category in visits
    ]
    age_range = {"min_age": 18, "max_age": 60}
    folder = write_tables(
        tmp_path,
        ads_config=[
            {"store_id": n, "target_category": category, **age_range}
            for n, category in stores
        ],
        store_target_domains=with_sequential_ids(
            "id", [{"store_id": 2, "domain": "01"}] * 2
        ),
        crm_data=[
            {"msisdn": msisdn, "age": 30}
            for msisdn in ("01", "02", "02", "03", "", None)
        ],
        dpi_events=with_sequential_ids("event_id", events),
    )
    rates_df = diagnostics.campaign_win_rates(spark, folder)
    assert to_sorted_tuples(rates_df, "store_id", "matched", "audience") == [
        (1, 2, 2),
        (2, 6, 2),
        (2, 6, 2),
        (3, 1, 1),
        (4, 0, 0),
    ]


def test_win_rates_avoid_store_subscriber_shuffle_for_unskewed_keys(spark, sample):
    rates_df = diagnostics.campaign_win_rates(spark, sample)
    rates_df.collect()
    final_plan, _, _ = get_physical_plan(rates_df).partition("Initial Plan")
    shuffles = [
        line for line in final_plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert shuffles and not any(
        "msisdn" in line and "store_id" in line for line in shuffles
    )

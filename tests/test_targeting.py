"""Test voucher targeting rules against hand-computed cases with synthetic subscribers and stores."""

import math
import random
from collections import Counter

import pytest

from offerlake.plans import vouchers
from offerlake.sources.lake import read_table, table_path
from offerlake.targeting.eligibility import get_eligible_events
from offerlake.targeting.inputs import read_eligible_events, read_rulebook
from offerlake.targeting.rules import CATEGORY, DOMAIN, LOCATION
from offerlake.targeting.rules_sql import WINNERS
from tests.support import (
    assert_matches_sql,
    at,
    get_physical_plan,
    run_sql,
    to_sorted_tuples,
    write_tables,
)

STORE_FIELDS = (
    "store_id",
    "latitude",
    "longitude",
    "target_radius",
    "min_age",
    "max_age",
)
STORES = {
    "Fashion": (1, 10, 100, 2.0, 18, 35),
    "Sports": (2, 20, 110, 1.0, 25, 60),
    None: (3, 0, 0, 1.0, 18, 60),
}
UNKNOWN = object()

# Each case is (age, latitude, longitude, domain, category, expected (store, rule) or None).
CASES = {
    "location is the first rule": (
        30,
        "10",
        "100",
        "a.example",
        "Fashion",
        (1, LOCATION),
    ),
    "a repeat earns another": (30, "10", "100", "a.example", "Fashion", (1, LOCATION)),
    "domain beats category": (30, "15", "105", "a.example", "Fashion", (1, DOMAIN)),
    "category alone": (30, "15", "105", "x.example", "Fashion", (1, CATEGORY)),
    "store order outranks rule order": (
        30,
        "20",
        "110",
        "b.example",
        "Fashion",
        (1, CATEGORY),
    ),
    "domain ignores the band": (17, "10", "100", "a.example", "Fashion", (1, DOMAIN)),
    "below the band": (17, "10", "100", "x.example", "Fashion", None),
    "lower end of the band": (18, "10", "100", "x.example", "News", (1, LOCATION)),
    "upper end of the band": (35, "10", "100", "x.example", "News", (1, LOCATION)),
    "above the band": (36, "10", "100", "x.example", "News", None),
    "no age": (None, "10", "100", "a.example", "Fashion", None),
    "unknown subscriber": (UNKNOWN, "", "100", "a.example", "Fashion", None),
    "111 km away": (30, "11", "100", "x.example", "News", (1, LOCATION)),
    "222 km away": (30, "12", "100", "x.example", "News", None),
    "no range check": (30, "370", "460", "x.example", "News", (1, LOCATION)),
    "case counts": (30, "15", "105", "A.example", "fashion", None),
    "blank domain": (30, "15", "105", "", "Sports", (2, CATEGORY)),
    "null equals null": (30, "15", "105", "x.example", None, (3, CATEGORY)),
    "blank is not null": (30, "15", "105", "x.example", "", None),
    "NaN fails only location": (30, "nan", "100", "a.example", "News", (1, DOMAIN)),
    "missing_coordinate": (30, "", "100", "a.example", "News", None),
    "unreadable_coordinate": (30, "nan", "10,5", "a.example", "News", None),
    "infinite_coordinate": (30, "inf", "100", "a.example", "News", None),
}
EXPECTED_WINNERS = {name: case[-1] for name, case in CASES.items() if case[-1]}


@pytest.fixture(scope="module")
def cases(tmp_path_factory):
    """Write input tables with one subscriber per case, using the case name as the MSISDN."""
    fields = ("latitude", "longitude", "domain", "new_category")
    return write_tables(
        tmp_path_factory.mktemp("cases"),
        dpi_events=[
            {
                "event_id": n,
                "msisdn": name,
                "received_at": at(),
                **dict(zip(fields, case[1:])),
            }
            for n, (name, case) in enumerate(CASES.items())
        ],
        crm_data=[
            {"msisdn": name, "age": age}
            for name, (age, *_) in CASES.items()
            if age is not UNKNOWN
        ],
        ads_config=[
            {"target_category": category, **dict(zip(STORE_FIELDS, store))}
            for category, store in STORES.items()
        ],
        store_target_domains=[
            {"id": 1, "store_id": 1, "domain": "a.example"},
            {"id": 2, "store_id": 2, "domain": "b.example"},
            {"id": 3, "store_id": 1, "domain": ""},
        ],
    )


def collect_winners(result_df):
    rows = to_sorted_tuples(result_df, "msisdn", "store_id", "type_ad")
    assert len({name for name, *_ in rows}) == len(rows)
    return {name: (store_id, rule) for name, store_id, rule in rows}


def test_first_matching_store_wins(spark, cases, any_scale, tmp_path):
    result_df = vouchers.assign_vouchers(spark, cases, str(tmp_path))
    assert collect_winners(result_df) == EXPECTED_WINNERS
    assert ("blank domain", None) in to_sorted_tuples(result_df, "msisdn", "domain")
    rejected_df = spark.read.parquet(table_path(str(tmp_path), "rejected_events"))
    reasons = sorted(name for name in CASES if name.endswith("_coordinate"))
    assert to_sorted_tuples(rejected_df, "msisdn", "reason") == list(
        zip(reasons, reasons)
    )


def test_true_km_only_reduces_target_radius(spark, cases):
    expected = {
        name: winner
        for name, winner in EXPECTED_WINNERS.items()
        if name != "111 km away"
    }
    assert collect_winners(vouchers.assign_vouchers_true_km(spark, cases)) == expected


def test_read_rulebook_rejects_zero_divisor(spark, cases):
    with pytest.raises(ValueError, match="divisor"):
        read_rulebook(spark, cases, 0)


def test_append_continues_id_sequence_and_preserves_existing_rows(
    spark, cases, tmp_path
):
    first = to_sorted_tuples(
        vouchers.append_voucher_log(spark, cases, str(tmp_path)), "id", "msisdn"
    )
    second = to_sorted_tuples(
        vouchers.append_voucher_log(spark, cases, str(tmp_path)), "id", "msisdn"
    )
    assert first + second == list(
        enumerate([*EXPECTED_WINNERS, *EXPECTED_WINNERS], start=1)
    )
    assert (
        to_sorted_tuples(
            read_table(spark, str(tmp_path), "log_voucher"), "id", "msisdn"
        )
        == first + second
    )


def test_all_matches_filters_by_store_slot(spark, cases):
    rules = read_rulebook(spark, cases)
    events_df = read_eligible_events(spark, cases)
    columns = ("slot", "event_id", "type_ad")
    all_rows = to_sorted_tuples(rules.all_matches(events_df), *columns)
    filtered = to_sorted_tuples(
        rules.all_matches(events_df, among=lambda slot: slot > 1), *columns
    )
    assert filtered == [row for row in all_rows if row[0] > 1] and 0 < len(
        filtered
    ) < len(all_rows)


def test_all_matches_returns_first_matching_rule_per_event_and_store(spark, awkward):
    matches_df = read_rulebook(spark, awkward).all_matches(
        read_eligible_events(spark, awkward)
    )
    sql = f"WITH {WINNERS} SELECT event_id, slot, type_ad FROM matches"
    assert_matches_sql(matches_df.select("event_id", "slot", "type_ad"), sql, awkward)


@pytest.mark.parametrize(
    "tables, events_per_voucher", [("awkward", 10), ("sample", 25)]
)
def test_quota_assignment_matches_sequential_reference(
    spark, request, tables, events_per_voucher
):
    data_dir = request.getfixturevalue(tables)
    quota = math.ceil(
        run_sql("FROM dpi_events", data_dir).num_rows / events_per_voucher
    )
    matches = run_sql(f"WITH {WINNERS} FROM matches", data_dir)
    issued_counts, assignments = Counter(), {}
    for _, event_id, store_id, rule in to_sorted_tuples(
        matches, "received_at", "event_id", "store_id", "type_ad"
    ):
        if event_id not in assignments and issued_counts[store_id] < quota:
            issued_counts[store_id] += 1
            assignments[event_id] = (event_id, store_id, rule)
    assert list(issued_counts.values()).count(quota) >= 2
    result_df = vouchers.assign_vouchers_with_quotas(
        spark, data_dir, events_per_voucher=events_per_voucher
    )
    assert to_sorted_tuples(result_df) == sorted(assignments.values())


def test_events_are_matched_in_the_jvm_without_a_shuffle(spark, sample):
    events_df, profiles_df = (
        read_table(spark, sample, name) for name in ("dpi_events", "crm_data")
    )
    winners_df = (
        read_rulebook(spark, sample)
        .frozen()
        .award(get_eligible_events(events_df, profiles_df))
    )
    plan = get_physical_plan(winners_df.select("event_id", "store_id"))
    for unwanted in (
        "Exchange hash",
        "Cartesian",
        "NestedLoop",
        "Python",
        "province_name",
    ):
        assert unwanted not in plan
    assert plan.count("RLIKE") == 2


def test_rules_are_broadcast_for_5000_stores(spark, sample, tmp_path):
    rng = random.Random(0)
    stores = [
        (n, rng.uniform(9, 22), rng.uniform(103, 109), rng.uniform(0, 5), 18, 60)
        for n in range(5000)
    ]
    data_dir = write_tables(
        tmp_path, ads_config=[dict(zip(STORE_FIELDS, store)) for store in stores]
    )
    events_df, profiles_df = (
        read_table(spark, sample, name) for name in ("dpi_events", "crm_data")
    )
    plan = get_physical_plan(
        read_rulebook(spark, data_dir)
        .frozen()
        .award(get_eligible_events(events_df, profiles_df))
    )
    assert "Exchange hash" not in plan and "dpi_events" in plan


def test_matching_slots_deduplicates_outside_interpreted_generate_node(spark, cases):
    matched_df = read_rulebook(spark, cases).matching_slots(
        read_eligible_events(spark, cases)
    )
    (dedup_node,) = (
        node
        for node in get_physical_plan(matched_df).splitlines()
        if "array_distinct" in node
    )
    assert "Generate" not in dedup_node


def test_matching_slots_uses_exact_distance_at_radius_boundary(
    spark, any_scale, tmp_path
):
    radii = [2.0, 0.0, 0.01, -1.0, math.nan, None]
    stores = [(n, 10, 100, radius, 18, 60) for n, radius in enumerate(radii)]
    stores += [stores[0], (None, 11, 100, 0.5, 18, 60), (9, 370, 460, 2.0, 18, 60)]
    boundary_lats = [10 + math.degrees(km / 6371) for km in (0, 1, 200)]
    offsets = [
        0,
        *(sign * 10.0**-digits for digits in range(1, 16) for sign in (1, -1)),
    ]
    latitudes = [
        lat + turns * 360 + offset
        for lat in boundary_lats
        for turns in (0, 1e9)
        for offset in offsets
    ]
    data_dir = write_tables(
        tmp_path,
        ads_config=[
            {"target_category": "Music", **dict(zip(STORE_FIELDS, store))}
            for store in stores
        ],
        crm_data=[{"msisdn": "01", "age": 30}],
        dpi_events=[
            {
                "event_id": n,
                "msisdn": "01",
                "latitude": str(latitude),
                "longitude": "100",
            }
            for n, latitude in enumerate([math.nan, *latitudes])
        ],
    )
    rules = read_rulebook(spark, data_dir)
    events_df = read_eligible_events(spark, data_dir)
    expected = {n: [] for n in range(len(latitudes) + 1)}
    for event_id, slot in dict.fromkeys(
        to_sorted_tuples(rules.all_matches(events_df), "event_id", "slot")
    ):
        expected[event_id].append(slot)
    matched_df = rules.matching_slots(events_df)
    assert set(matched_df.columns) == {*events_df.columns, "slots"}
    assert dict(to_sorted_tuples(matched_df, "event_id", "slots")) == expected
    assert (expected[0], expected[1]) == ([], [0, 1, 2, 9])


def test_last_store_in_group_shadows_first(spark, tmp_path):
    stores = [
        (1, 10, 100, 1.0, 18, 60),
        (2, 20, 110, 2.0, 18, 60),
        (3, 20, 110, 1.0, 18, 60),
    ]
    coordinates = [("10", "100"), ("20", "110"), ("21.5", "110")]
    data_dir = write_tables(
        tmp_path,
        ads_config=[
            {"target_category": "Music", **dict(zip(STORE_FIELDS, store))}
            for store in stores
        ],
        crm_data=[{"msisdn": "01", "age": 30}],
        dpi_events=[
            {
                "event_id": n,
                "msisdn": "01",
                "latitude": latitude,
                "longitude": longitude,
            }
            for n, (latitude, longitude) in enumerate(coordinates)
        ],
    )
    shadowed_df = vouchers.assign_vouchers_shadowed(spark, data_dir)
    assert to_sorted_tuples(shadowed_df) == [(1, 1, 3, LOCATION), (2, 2, 2, LOCATION)]

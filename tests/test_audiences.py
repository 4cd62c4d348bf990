"""Tests for audience overlaps and their shuffle behavior. Subscribers and domains are synthetic."""

from offerlake.operators.overlap import Audiences
from offerlake.plans.audiences import suggest_target_domains
from tests.support import (
    create_df,
    get_physical_plan,
    settings,
    to_sorted_tuples,
    write_tables,
)


def build_audiences(spark, members):
    rows = [
        (msisdn, name)
        for name, subscribers in members.items()
        for msisdn in subscribers
    ]
    return Audiences.of(
        create_df(spark, rows, "msisdn string, label string"), "label", tile_width=2
    )


def test_suggestions_ignore_missing_values_and_duplicates(spark, any_scale, tmp_path):
    vouchers = [(1, "01"), (1, "02"), (1, ""), (1, None), (None, "01"), (2, "03")]
    visits = [
        ("01", "a"),
        ("02", "a"),
        ("03", "a"),
        ("04", "a"),
        ("01", "b"),
        ("02", "c"),
    ]
    visits += [("", "b"), (None, "b"), ("01", ""), ("01", None)]
    folder = write_tables(
        tmp_path,
        log_voucher=[
            {"store_id": store, "msisdn": msisdn} for store, msisdn in vouchers * 2
        ],
        dpi_events=[
            {"msisdn": msisdn, "domain": domain} for msisdn, domain in visits * 2
        ],
        store_target_domains=[
            {"store_id": 1, "domain": "c"},
            {"domain": "a"},
            {"store_id": 2},
        ]
        * 2,
    )
    assert to_sorted_tuples(suggest_target_domains(spark, folder, least_shared=1)) == [
        (1, 1, "b", 1, 1, 1.0),
        (1, 2, "a", 2, 4, 0.5),
        (2, 1, "a", 1, 4, 0.25),
    ]


def test_overlap_counts_are_not_shuffled_by_pair_key(spark):
    plan = get_physical_plan(build_audiences(spark, {"a": "12", "b": "23"}).overlaps())
    shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert shuffles and not any(
        "number_a" in line and "number_b" in line for line in shuffles
    )


def test_skewed_block_is_split_by_aqe_and_reaggregated(spark, large_scale):
    steps = {"a": 1, "b": 2, "c": 300}
    members = {name: map(str, range(0, 600, step)) for name, step in steps.items()}
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1"}):
        overlaps_df = build_audiences(spark, members).overlaps(least_shared=2)
        actual = sorted(
            (row.name_a, row.name_b, row.shared) for row in overlaps_df.collect()
        )
    assert actual == [("a", "b", 300), ("a", "c", 2), ("b", "c", 2)]
    plan = get_physical_plan(overlaps_df)
    assert "AQEShuffleRead skewed" in plan and "Exchange rangepartitioning" not in plan


def test_large_audiences_share_a_tile_and_pair_order_is_preserved(spark):
    audiences = build_audiences(spark, {"a": "123", "b": "4", "c": "5", "d": "1234"})
    expected = [("1", 0), ("2", 0), ("3", 0), ("4", 0), ("4", 1), ("5", 1)]
    assert to_sorted_tuples(audiences.tiles, "msisdn", "tile") == expected
    assert to_sorted_tuples(audiences.overlaps()) == [
        (1, "b", 1, "d", 4),
        (3, "a", 3, "d", 4),
    ]

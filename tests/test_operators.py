"""Tests that compare table operators with brute-force reference results."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id

from offerlake.operators.graphs import connected_components, page_rank, spread_labels
from offerlake.operators.joins import HotKeys, broadcast_if_small, join_skewed
from offerlake.operators.overlap import Audiences
from offerlake.operators.ranking import top_ranks
from offerlake.operators.sampling import sample_from_pools
from offerlake.operators.sequences import assign_ids, with_preceding_aggregates
from offerlake.operators.shortlists import top_unseen_items
from offerlake.operators.spatial import Coverage, join_nearest
from tests.support import (
    create_df,
    great_circle_km,
    get_physical_plan,
    settings,
    to_sorted_tuples,
)


@pytest.fixture
def rng():
    return random.Random(1)


def largest_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, large_scale, rng, how):
    keys = [rng.choice([1, 1, 1, 2, 3, 4, None, None]) for _ in range(200)]
    fact_df = create_df(spark, list(enumerate(keys)), "id bigint, key int")
    dim_df = create_df(
        spark, [(1, "a"), (1, "b"), (3, "c"), (None, "d")], "key bigint, name string"
    )
    assert HotKeys.of(fact_df, ["key"])
    salted_df = join_skewed(fact_df, dim_df, ["key"], how, spread_by="id")
    assert to_sorted_tuples(salted_df) == to_sorted_tuples(
        fact_df.join(dim_df, "key", how)
    )


def test_hot_key_is_distributed_across_partitions(spark, large_scale):
    skewed_df = spark.range(20_000).withColumn("key", col("id") * (col("id") % 2))
    dim_df = spark.range(20_000).toDF("key")
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = join_skewed(skewed_df, dim_df, ["key"], "inner", spread_by="id")
        lagged_df = with_preceding_aggregates(
            skewed_df, ["key"], ["id"], latest={"before": col("id")}
        )
        assert largest_partition_share(joined_df) < 0.2
        assert (
            largest_partition_share(lagged_df.filter("before IS NULL OR before < id"))
            < 0.2
        )


def test_broadcast_depends_on_measured_bytes(spark):
    fact_df = spark.range(10)
    with settings(spark, {"spark.offerlake.broadcastBytes": "1000"}):
        for width, expected in [(10, True), (1000, False)]:
            dim_df = broadcast_if_small(
                fact_df.withColumn("text", repeat(lit("x"), width))
            )
            with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
                assert (
                    "BroadcastHashJoin" in get_physical_plan(fact_df.join(dim_df, "id"))
                ) == expected


def test_top_ranks_keeps_ties_and_limits_before_shuffle(spark):
    scores = zip("abcdefg", [9, 7, 7, 5, 4, 4, 1])
    df = create_df(
        spark,
        [(None, *score) for score in scores],
        "kind string, name string, score int",
    )
    ranked_df = top_ranks(df, ["kind"], "score", 5)
    assert to_sorted_tuples(ranked_df, "name", "rank") == list(
        zip("abcdef", [1, 2, 2, 4, 5, 5])
    )
    assert "5, Partial" in get_physical_plan(ranked_df)


def test_ids_are_consecutive_across_partitions(spark, any_scale, rng):
    rows = [(rng.choice([0, 0, 0, rng.randrange(50)]), n) for n in range(300)]
    result_df = assign_ids(
        create_df(spark, rows, "time int, n int"), ["time", "n"], "id", 2**40
    )
    assert to_sorted_tuples(result_df) == [
        (*row, id) for id, row in enumerate(sorted(rows), 2**40)
    ]


def test_preceding_aggregates_span_partitions(spark, any_scale, rng):
    keys = ["hot"] * 6 + [None, None, "a", "b"]
    rows = [
        (rng.choice(keys), time, time if time % 97 == 5 else None)
        for time in range(400)
    ]
    last_values = {}
    running_totals = Counter()
    expected = []
    for key, time, value in rows:
        expected.append((time, last_values.get(key), running_totals[key]))
        if value is not None:
            last_values[key] = value
            running_totals[key] += value
    result_df = with_preceding_aggregates(
        create_df(spark, rows, "key string, time int, value int"),
        ["key"],
        ["time"],
        latest={"last": col("value")},
        totals={"total": col("value")},
    )
    assert to_sorted_tuples(result_df, "time", "last", "total") == expected


def generate_skewed_positions(rng, count):
    """Generate global (id, lat, lon) rows skewed toward a pole, the antimeridian and one town."""
    areas = [
        (-90, 90, -180, 180),
        (89, 90, -180, 180),
        (-1, 1, 179.5, 180),
        (-1, 1, -180, -179.5),
    ]
    areas.append((10, 10.05, 100, 100.05))
    bboxes = (rng.choice(areas) for _ in range(count))
    return [
        (n, rng.uniform(*bbox[:2]), rng.uniform(*bbox[2:]))
        for n, bbox in enumerate(bboxes)
    ]


@pytest.mark.parametrize(
    "radii", [(0.0, 0.5, 3.0), (0.0, 50.0, 400.0), (1.0, float("inf"))]
)
def test_coverage_join_returns_points_within_radius(spark, any_scale, rng, radii):
    stores = [
        (*store, rng.choice(radii)) for store in generate_skewed_positions(rng, 40)
    ]
    points = generate_skewed_positions(rng, 400) + [
        (1000 + n, lat, lon) for n, lat, lon, _ in stores
    ]
    points += [
        (2000, 169.99, 280.01),
        (2001, 370.01, -259.99),
        (2002, float("nan"), 0.0),
    ]
    coverage = Coverage.of(
        create_df(
            spark,
            stores,
            "store_id bigint, store_lat double, store_lon double, radius double",
        ),
        col("radius"),
    )
    matched_df = coverage.join(
        create_df(spark, points, "event_id bigint, lat double, lon double")
    )
    assert to_sorted_tuples(matched_df, "event_id", "store_id") == [
        (point[0], store[0])
        for point, store in itertools.product(points, stores)
        if great_circle_km(point[1:], store[1:3]) <= store[3]
    ]


def test_join_nearest_finds_store_at_any_distance(spark, any_scale, rng):
    stores = generate_skewed_positions(rng, 30)
    stores += [(-1, *stores[5][1:]), (99, *stores[6][1:])]
    points = generate_skewed_positions(rng, 500) + [
        (500, -90.0, 0.0),
        (501, 0.0, 180.0),
    ]
    nearest_df = join_nearest(
        create_df(spark, points, "event_id bigint, lat double, lon double"),
        create_df(spark, stores, "store_id bigint, store_lat double, store_lon double"),
    )
    assert to_sorted_tuples(nearest_df, "event_id", "store_id") == [
        (
            point[0],
            min((great_circle_km(point[1:], store[1:]), store[0]) for store in stores)[
                1
            ],
        )
        for point in points
    ]


def test_audience_overlaps_across_tiles(spark, any_scale, rng):
    def build_audiences(names):
        pairs = {(str(rng.randrange(60)), rng.choice(names)) for _ in range(300)}
        pairs |= {("shared line", name) for name in names}
        members = {
            name: {msisdn for msisdn, label in pairs if label == name} for name in names
        }
        df = create_df(spark, list(pairs), "msisdn string, label string")
        return members, Audiences.of(df, "label", tile_width=4)

    def compute_expected_overlaps(left, right, pairs):
        sizes = (
            (a, b, len(left[a]), len(right[b]), len(left[a] & right[b]))
            for a, b in pairs
        )
        return [row for row in sizes if row[-1] >= 6]

    letters, letter_audiences = build_audiences("abcdefghijklmn")
    digits, digit_audiences = build_audiences("012345")
    columns = ("name_a", "name_b", "size_a", "size_b", "shared")
    expected_within = compute_expected_overlaps(
        letters, letters, itertools.combinations(letters, 2)
    )
    assert (
        to_sorted_tuples(letter_audiences.overlaps(least_shared=6), *columns)
        == expected_within
    )
    expected_between = compute_expected_overlaps(
        letters, digits, itertools.product(letters, digits)
    )
    assert (
        to_sorted_tuples(letter_audiences.overlaps(digit_audiences, 6), *columns)
        == expected_between
    )


def test_connected_components_of_long_chain_and_star(spark, large_scale):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(-5, -5)]
    )
    members = defaultdict(set)
    components_df = connected_components(
        create_df(spark, edges, "source bigint, target bigint")
    )
    for node, component in to_sorted_tuples(components_df):
        members[component].add(node)
    assert list(members.values()) == [{-5}, set(range(301)), set(range(1000, 1100))]


def test_page_rank_redistributes_dangling_node_scores(spark):
    edges_df = create_df(
        spark,
        [("a", "b", 3), ("a", "c", 1)],
        "source string, target string, weight int",
    )
    scores = dict(
        to_sorted_tuples(
            page_rank(edges_df, iterations=1, damping=0.9), "node", "score"
        )
    )
    base = 0.1 / 3 + 0.9 * 2 / 9
    assert scores == pytest.approx(
        {"a": base, "b": base + 0.9 / 4, "c": base + 0.9 / 12}
    )


def test_labels_propagate_one_hop_per_iteration(spark):
    edges = [
        ("x", "a", 1),
        ("a", "y", 1),
        ("b", "a", 1),
        ("b", "c", 1),
        ("far", "off", 9),
    ]
    edges += [("x", "d", 2), ("d", "y", 2), ("y", "d", 1)]
    labelled_df = spread_labels(
        create_df(spark, edges, "source string, target string, weight bigint"),
        create_df(
            spark,
            [("x", "X"), ("y", "Y"), ("unvisited", "Z")],
            "node string, label string",
        ),
    )
    assert {
        node: (label, step) for node, label, step in to_sorted_tuples(labelled_df)
    } == {
        **{"x": ("X", 0), "y": ("Y", 0), "a": ("X", 1), "d": ("Y", 1)},
        **{"b": ("X", 2), "c": ("X", 3), "far": (None, None), "off": (None, None)},
    }


def test_sampling_is_uniform_and_deterministic_per_seed(spark):
    recipients_df = spark.range(3000).withColumn("pool", lit("p"))

    def sample_items(items, seed):
        pool_df = create_df(
            spark, [("p", item) for item in items], "pool string, item string"
        )
        sampled_df = sample_from_pools(
            recipients_df,
            pool_df,
            taker="id",
            pool="pool",
            item="item",
            count=3,
            seed=seed,
        )
        return [
            tuple(chosen) for _, chosen in to_sorted_tuples(sampled_df, "id", "chosen")
        ]

    samples = sample_items("abcde", seed=1)
    counts = Counter(samples)
    assert set(counts) == set(itertools.combinations("abcde", 3))
    assert all(240 < count < 360 for count in counts.values())
    assert sample_items("eeedcbaa", seed=1) == samples != sample_items("abcde", seed=2)


def test_top_unseen_items_skips_any_number_of_seen_items(spark, rng):
    candidates = [("all", item, 20_000.0 - item) for item in range(20_000)]
    candidates += [("few", item, rng.random()) for item in rng.sample(range(40), 5)]
    list_weights = [(owner, "all", 1.0) for owner in range(4)] + [
        (1, "few", 1e5),
        (2, "few", 1e5),
    ]
    seen = {(1, item) for item in range(30)} | {(2, item) for item in range(19_998)}
    seen |= {(3, item) for item in range(20_000)}
    expected = []
    for owner in range(4):
        scores = defaultdict(float)
        weights = {
            name: weight
            for list_owner, name, weight in list_weights
            if list_owner == owner
        }
        for name, item, value in candidates:
            if name in weights and (owner, item) not in seen:
                scores[item] = max(scores[item], weights[name] * value)
        top_items = sorted(scores, key=scores.get, reverse=True)[:3]
        expected += [
            (owner, rank, item, scores[item]) for rank, item in enumerate(top_items, 1)
        ]
    result_df = top_unseen_items(
        create_df(spark, candidates, "list string, item int, value double"),
        create_df(spark, list_weights, "owner int, list string, weight double"),
        create_df(spark, list(seen), "owner int, item int"),
        count=3,
    )
    assert to_sorted_tuples(result_df) == expected

"""Compare sketch-based reports with exact results, including inputs that exceed sketch capacity."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from offerlake.plans import estimates
from tests.support import at, run_sql, to_sorted_tuples, write_tables


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    rng = random.Random(3)
    rows = [
        {
            "event_id": n,
            "id": n,
            "msisdn": str(rng.randrange(90_000)),
            "domain": str(int(rng.paretovariate(0.2))),
            "new_category": rng.choice("ab"),
            "store_id": 1,
            "event_time": at(),
            "received_at": at(seconds=rng.expovariate(0.01) - 5),
            "created_at": at(rng.choice([1, 2, 7, 8, 20])),
        }
        for n in range(150_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), dpi_events=rows, log_voucher=rows
    )


@pytest.fixture(params=["awkward", "sample", "crowded"])
def tables(request):
    return request.getfixturevalue(request.param)


def columns(sql, folder):
    return zip(*run_sql(sql, folder).to_pydict().values())


def test_store_reach(spark, tables):
    recipients = defaultdict(list)
    sql = "SELECT store_id, created_at::DATE, msisdn FROM log_voucher"
    for store, day, msisdn in columns(sql, tables):
        if store is not None and msisdn is not None:
            recipients[store, day].append(msisdn)
    rows = to_sorted_tuples(estimates.approx_store_reach(spark, tables))
    assert [row[:2] for row in rows] == sorted(recipients)
    for store, day, vouchers, reach in rows:
        weekly_recipients = [
            recipient
            for lag in range(7)
            for recipient in recipients[store, day - timedelta(lag)]
        ]
        assert vouchers == len(weekly_recipients)
        assert reach == pytest.approx(len(set(weekly_recipients)), rel=0.03)


def test_heavy_hitter_domains(spark, tables):
    sql = "SELECT new_category, domain FROM dpi_events WHERE new_category <> '' AND domain <> ''"
    pair_counts = Counter(columns(sql, tables))
    totals = Counter(category for category, _ in pair_counts.elements())
    rows = to_sorted_tuples(estimates.approx_heavy_domains(spark, tables))
    heavy_hitters = {
        pair for pair, visits in pair_counts.items() if visits >= 0.01 * totals[pair[0]]
    }
    assert heavy_hitters <= {row[:2] for row in rows}
    for category, domain, visits, total in rows:
        assert total == totals[category]
        assert (
            pair_counts[category, domain]
            >= 0.005 * total
            >= abs(visits - pair_counts[category, domain])
        )


def test_arrival_delay(spark, tables):
    delays = defaultdict(list)
    sql = "SELECT province_id, epoch_us(received_at) - epoch_us(event_time) FROM dpi_events"
    for province, micros in columns(
        f"{sql} WHERE event_time IS NOT NULL ORDER BY 2", tables
    ):
        delays[province or None].append(micros / 1e6)
    rows = to_sorted_tuples(estimates.approx_arrival_delay(spark, tables))
    assert dict(row[:2] for row in rows) == {
        key: len(values) for key, values in delays.items()
    }
    for province, n, *quantiles in rows:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * n)
            max_rank = math.ceil((probability + 0.005) * n)
            assert (
                delays[province][max(min_rank, 1) - 1]
                <= estimate
                <= delays[province][max_rank - 1]
            )


def test_category_overlap(spark, tables):
    audiences = defaultdict(set)
    for category, msisdn in columns(
        "SELECT new_category, msisdn FROM dpi_events", tables
    ):
        if category and msisdn:
            audiences[category].add(msisdn)
    rows = to_sorted_tuples(estimates.approx_category_overlap(spark, tables))
    assert [row[:2] for row in rows] == list(
        itertools.combinations(sorted(audiences), 2)
    )
    for a, b, union_size, intersection_size in rows:
        exact = len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b])
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=0.03 * exact[0]
        )

"""Small test tables covering edge cases. All numbers, locations and corrupt values are synthetic."""

import json
import random
from datetime import timedelta

from offerlake.schemas import EVENT_FIELDS
from tests.support import at

HOT_MSISDN = "000100000001"
MSISDNS = [f"0001000000{n:02}" for n in range(2, 14)]
EDGE_CASE_MSISDNS = [
    "",
    None,
    "100000002",
    "+99900100000003",
    "000100000004 ",
    "000199999999",
]
DOMAINS = [f"{name}.example" for name in "abcdefgh"]
EDGE_CASE_DOMAINS = [
    "",
    None,
    "A.example",
    "www.b.example",
    " c.example",
    "é.example",
    "\U0001f600.test",
]
CATEGORIES = [
    "Music",
    "Games",
    "Food, Drink",
    "music",
    "Cafés",
    "Cafe\u0301s",
    "",
    None,
]
POSITIONS = [
    (10.0, 100.0),
    (10.004, 100.0),
    (10.01, 100.01),
    (11.0, 100.0),
    (20.0, 110.0),
    (-21.4, 179.999),
    (-21.4, -179.999),
    (89.999, 10.0),
    (89.999, -170.0),
    (0.0, 0.0),
]
EDGE_CASE_COORDINATES = [
    "",
    None,
    "nan",
    "NaN",
    "inf",
    "N/A",
    "10,5",
    "1.0e+01",
    " 10 ",
    "100.0",
    "10f",
]

# Gaps at, just below and just above each time threshold used by the jobs.
TIME_GAPS_SECONDS = [
    0,
    0,
    1,
    60,
    1799,
    1800,
    1801,
    3600,
    3601,
    7200,
    7201,
    86399,
    86400,
    86401,
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every table in the data model, keyed by table name."""
    rng = random.Random(seed)
    events = _generate_events(rng)
    return {
        "dpi_events": events,
        "dpi_messages": _generate_messages(rng, events[::3]),
        "dpi_csv_lines": _generate_csv_lines(),
        "log_voucher": _generate_vouchers(rng, events),
        **_generate_campaigns(rng),
        **_generate_profiles(rng),
        **_generate_catalog(rng),
    }


def _random_msisdn(rng: random.Random) -> str | None:
    return rng.choice([HOT_MSISDN] * 15 + MSISDNS * 2 + EDGE_CASE_MSISDNS)


def _random_domain(rng: random.Random) -> str | None:
    return rng.choice(DOMAINS[:1] * 8 + DOMAINS * 2 + EDGE_CASE_DOMAINS)


def _random_time_gap(rng: random.Random) -> timedelta:
    return timedelta(seconds=rng.choice(TIME_GAPS_SECONDS))


def _generate_events(rng: random.Random) -> list[dict]:
    rows = []
    for event_id in rng.sample(range(-20, 5000), 600):
        if rows and rng.random() < 0.25:
            original = rng.choice([rows[0], rows[-1]])
            resent_at = original["received_at"] + _random_time_gap(rng)
            rows.append({**original, "event_id": event_id, "received_at": resent_at})
            continue
        event_time = at(rng.choice([1, 10, 15, 20, 29])) + _random_time_gap(rng)
        position = [
            str(degrees) for degrees in rng.choice(POSITIONS[:3] * 2 + POSITIONS)
        ]
        if rng.random() < 0.15:
            position[rng.randrange(2)] = rng.choice(EDGE_CASE_COORDINATES)
        fields = [
            _random_msisdn(rng),
            *position,
            _random_domain(rng),
            rng.choice(CATEGORIES),
        ]
        fields += [rng.choice(["Tỉnh A", "", None]), rng.choice(["01", "1", "", None])]
        rows.append(
            {
                "event_id": event_id,
                **dict(zip(EVENT_FIELDS, fields)),
                "event_time": event_time if rng.random() < 0.95 else None,
                "received_at": event_time
                + _random_time_gap(rng) * rng.choice([0, 0, 1, 1, -1]),
            }
        )
    return rows


def _generate_messages(rng: random.Random, events: list[dict]) -> list[dict]:
    malformed = [
        None,
        "",
        "{",
        "[]",
        "null",
        "17",
        '"ping"',
        "{'msisdn': '1'}",
        "{} {}",
        "[{}]",
        "{}",
    ]
    rows = []
    for event in events:
        body = {name: event[name] for name in EVENT_FIELDS if rng.random() < 0.95}
        if rng.random() < 0.2:
            body |= {
                "latitude": 10.004,
                "province_id": 7,
                "extra": {"domain": [1, "x"]},
            }
        payload = (
            malformed.pop()
            if malformed
            else json.dumps(body, ensure_ascii=rng.random() < 0.5)
        )
        rows.append({**event, "message_id": event["event_id"], "payload": payload})
    return rows


def _generate_csv_lines() -> list[dict]:
    files = {
        "plain.csv": [
            "",
            ",".join(EVENT_FIELDS),
            "007,1,2,a.example,Music,Tỉnh A,01",
            "",
            ",,",
        ],
        "quoted.csv": [
            '"domain","cell","msisdn","domain"',
            'x,"a,b",007,"say ""hi"""',
            '"",\\,"back\\",last,surplus',
            'x,"never closed,007',
            " ",
            '""""',
        ],
        "header_only.csv": ["msisdn"],
        "blank.csv": [""],
    }
    lines = [
        {"line_id": 10 * line_index + file_index, "file_name": name, "line_text": text}
        for file_index, (name, texts) in enumerate(files.items())
        for line_index, text in enumerate(texts)
    ]
    return lines[::-1]


def _generate_vouchers(rng: random.Random, events: list[dict]) -> list[dict]:
    rows = []
    for voucher_id in rng.sample(range(2**33, 2**33 + 4000), 500):
        event = rng.choice(events)
        new_voucher = {
            **event,
            "store_id": rng.choice([2, 2, 2, 4, 6, 8, 10, 999, None]),
            "store_name": rng.choice(["Old name", "New name", "", None]),
            "gender": rng.choice(["Male", "Female", None]),
            "age": rng.choice([None, -1, 0, 1, 19, 20, 35, 120, 121]),
            "type_ad": rng.choice([1, 2, 3, 1, 2, 3, 0, None]),
        }
        voucher = rows[0] if rows and rng.random() < 0.2 else new_voucher
        created_at = (event["event_time"] or at(11)) - _random_time_gap(rng)
        rows.append({**voucher, "id": voucher_id, "created_at": created_at})
    return rows


def _generate_campaigns(rng: random.Random) -> dict[str, list[dict]]:
    nan = float("nan")
    positions = [
        *POSITIONS,
        *POSITIONS[:3],
        (None, 100.0),
        (nan, 100.0),
        (100.0, 100.0),
    ]
    radii = [0.0, 0.5, 0.5, 2.0, 2.0, 5.0, None, nan, -1.0]
    age_ranges = [
        (18, 35),
        (18, 35),
        (25, 60),
        (0, 999),
        (40, 20),
        (None, 50),
        (30, 30),
    ]
    stores = [
        {
            "store_id": 2 * index,
            "store_name": rng.choice([f"Store {index}", "", None]),
            "target_domains": rng.choice(
                [None, "", "a.example, b.example,,a.example,", "z.test"]
            ),
            "target_category": rng.choice(CATEGORIES[:2] + CATEGORIES),
            "target_radius": rng.choice(radii),
            **dict(zip(("latitude", "longitude"), position)),
            **dict(zip(("min_age", "max_age"), rng.choice(age_ranges))),
        }
        for index, position in enumerate(positions * 2, start=1)
    ]
    targets = [
        {
            "id": 3 * index,
            "store_id": rng.choice([4, 8, 30, 60, None]),
            "domain": domain,
        }
        for index, domain in enumerate([*DOMAINS[1:4] * 3, *EDGE_CASE_DOMAINS])
    ]
    return {
        "ads_config": rng.sample(stores, len(stores)),
        "store_target_domains": targets,
    }


def _generate_profiles(rng: random.Random) -> dict[str, list[dict]]:
    ages = [34, 18, 35, 36, 17, 25, 30, 60, None, 0, -1, 999, 30]
    existing_rows = [
        {
            "msisdn": msisdn,
            "age": age,
            "gender": rng.choice(["Male", "Female", "", None]),
        }
        for msisdn, age in zip([HOT_MSISDN, *MSISDNS[:-1], ""], ages)
    ]
    raw_ages = [
        "25",
        " 25 ",
        "+7",
        "-1",
        "25.0",
        "25.5",
        "unknown",
        "2147483648",
        "",
        None,
    ]
    addresses = [
        '1 "A" St, B',
        "two\nlines",
        "cr\r\nlf",
        "back\\",
        " padded ",
        "#1",
        "",
        None,
    ]
    raw_rows = [
        {
            "row_seq": row_seq,
            "msisdn": rng.choice([_random_msisdn(rng), f"09{rng.randrange(40)}"]),
            "age": rng.choice(raw_ages),
            "gender": rng.choice(["Male", "Female", "male", "F", "", None]),
            "address": rng.choice(addresses),
        }
        for row_seq in rng.sample(range(1000), 120)
    ]
    updates = [
        {
            "update_id": update_id,
            "batch_no": rng.choice([1, 2, 5]),
            "msisdn": _random_msisdn(rng) or MSISDNS[-1],
            "age": rng.choice(ages),
            "gender": rng.choice(["Male", "Female", None]),
            "updated_at": at(rng.choice([10, 20])) + _random_time_gap(rng),
        }
        for update_id in rng.sample(range(1000), 40)
    ]
    return {
        "crm_data": existing_rows,
        "crm_rows": raw_rows,
        "crm_updates": updates + updates[:8],
    }


def _generate_catalog(rng: random.Random) -> dict[str, list[dict]]:
    existing = zip(
        ["b.example", "c.example", "d.example", "", "D.example"],
        ["Music", "", None] * 2,
    )
    rows = [
        {
            "row_seq": row_seq,
            "batch_no": rng.choice([1, 2, 4]),
            "domain": rng.choice(
                [_random_domain(rng), "e\u0301.example", f"{rng.randrange(9)}.test"]
            ),
            "category": rng.choice(CATEGORIES),
            "listed_at": rng.choice([at(1), at(2), None]),
        }
        for row_seq in rng.sample(range(1000), 90)
    ]
    return {
        "domain_data": [
            {"domain": domain, "category": category} for domain, category in existing
        ],
        "domain_rows": [*rows, {"row_seq": 1000, "batch_no": 3, "domain": ""}],
    }

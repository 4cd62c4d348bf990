"""Tests for column expressions. All malformed input is synthetic."""

import csv
import json
import math
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit, when

from offerlake.functions.clock import HOUR, period_start, utc_date
from offerlake.functions.csv_cells import has_unclosed_quote, split_cells
from offerlake.functions.demographics import age_decade
from offerlake.functions.geo import haversine_km
from offerlake.functions.payloads import decode_json_object, encode_json_object
from offerlake.functions.text import (
    blank_to_null,
    ignoring_case_and_accents,
    parse_double,
    parse_whole_number,
    split_domain_list,
)
from tests.support import at, create_df, records

few_examples = settings(max_examples=5, deadline=None, database=None)


def apply(spark, column_fn, values, dtype="string"):
    df = create_df(spark, [(value,) for value in values], f"value {dtype}")
    return [
        row["result"] for row in records(df.select(column_fn("value").alias("result")))
    ]


def assert_maps(spark, column_fn, cases, dtype="string"):
    assert dict(zip(cases, apply(spark, column_fn, list(cases), dtype))) == cases


def test_parse_double(spark):
    valid = {
        "1.5": 1.5,
        " -2 ": -2,
        "1.05e+01": 10.5,
        ".5": 0.5,
        "5.": 5,
        "-Infinity": -math.inf,
    }
    invalid = ["", " ", None, "10,5", "N/A", "1.5f", "1d", "0x1p3", "1 2", "e5", "."]
    assert_maps(spark, parse_double, valid | dict.fromkeys(invalid))
    assert all(map(math.isnan, apply(spark, parse_double, ["nan", "NaN", " NAN "])))


def test_parse_whole_number(spark):
    valid = {
        "25": 25,
        " +25 ": 25,
        "-1": -1,
        "25.0": 25,
        "007": 7,
        "2147483647": 2**31 - 1,
    }
    invalid = ["25.5", "25.", "2e1", "2147483648", "25\n", "unknown", "", None]
    assert_maps(spark, parse_whole_number, valid | dict.fromkeys(invalid))


def test_blank_to_null_converts_only_empty_strings(spark):
    assert_maps(
        spark, blank_to_null, {"": None, None: None, " ": " ", "0": "0", "nan": "nan"}
    )


def test_normalization_changes_only_case_and_accents(spark):
    normalized = dict.fromkeys(["CAFÉ.vn", "cafe\u0301.vn", "Cậfệ.VN"], "cafe.vn")
    unchanged = {
        text: text for text in ["ca fe-1", "a\u00a0b", "straße", "đ", "한국", None]
    }
    assert_maps(spark, ignoring_case_and_accents, normalized | unchanged)


def test_split_domain_list(spark):
    assert_maps(spark, split_domain_list, {"a, b,,a,": ["a", "b"], "": [], None: None})


def test_age_decade(spark):
    assert_maps(
        spark, age_decade, {0: None, 1: 0, 19: 10, 20: 20, 120: 120, 121: None}, "int"
    )


def test_dates_and_hours_use_utc_regardless_of_session_timezone(spark):
    date_cases = {
        at(1, hours=24, microseconds=-1): date(2024, 1, 1),
        at(2): date(2024, 1, 2),
        datetime(1969, 12, 31, 23, tzinfo=UTC): date(1969, 12, 31),
    }
    assert_maps(spark, utc_date, date_cases, "timestamp")
    hour_cases = {at(1, minutes=59): at(1), at(1, minutes=60): at(1, hours=1)}
    assert_maps(spark, lambda ts: period_start(ts, HOUR), hour_cases, "timestamp")


def test_haversine(spark):
    cases = {
        (10.0, 100.0, 20.0, 110.0): 1544.758,
        (0.0, 0.0, 0.0, 180.0): 20015.087,
        (0.0, 179.5, 0.0, -179.5): 111.195,
        (10.0, 100.0, 10.0, 100.0): 0.0,
        (100.0, 0.0, 80.0, 180.0): 0.0,
        (None, 0.0, 0.0, 0.0): None,
        (0.0, 0.0, 0.0, math.nan): math.nan,
    }
    df = create_df(spark, list(cases), "a double, b double, c double, d double")
    distances = [row[0] for row in df.select(haversine_km(*"abcd")).collect()]
    assert distances == pytest.approx(list(cases.values()), abs=1e-3, nan_ok=True)


@few_examples
@given(st.lists(st.text('a",\\ é', min_size=1), min_size=100, max_size=200))
def test_split_cells_matches_csv_module(spark, lines):
    def parse_with_spark(line):
        return when(~has_unclosed_quote(line), split_cells(line))

    def parse_with_csv_module(line):
        # An unclosed quote makes the reader consume the next line as part of the same record.
        parsed = list(csv.reader([line, "next"]))
        return parsed[0] if len(parsed) == 2 else None

    assert apply(spark, parse_with_spark, lines) == list(
        map(parse_with_csv_module, lines)
    )


def test_long_cells_and_payloads_are_not_truncated(spark):
    text = 'x"1,' * 100_000
    line = '"' + text.replace('"', '""') + '",end'
    assert apply(spark, split_cells, [line]) == [[text, "end"]]
    payload = json.dumps({"a": text, "b": 1})
    assert apply(spark, lambda p: decode_json_object(p, "ab"), [payload]) == [
        {"a": text, "b": "1"}
    ]


def test_decode_returns_null_for_malformed_or_non_object_json(spark):
    invalid = [
        None,
        "",
        "{",
        '{"a": "1"',
        "{'a': '1'}",
        "[]",
        '[{"a": "1"}]',
        "null",
        "7",
        '"a"',
    ]
    invalid += [
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{"a": "1",}',
        '{"a": 01}',
        '{"a": NaN}',
        "{1: 2}",
    ]
    assert_maps(
        spark, lambda payload: decode_json_object(payload, "a"), dict.fromkeys(invalid)
    )


def test_decode_preserves_numeric_literals_as_strings(spark):
    cases = {
        '{"a": 1.50, "b":-1E+2 }': {"a": "1.50", "b": "-1E+2"},
        '{"c": [1, {"a": 2}], "a": "x: 3, \\"4\\"", "b": 0}': {
            "a": 'x: 3, "4"',
            "b": "0",
        },
        ' {"a": "first", "a": "last", "A": "other"} ': {"a": "last", "b": None},
        "{}": {"a": None, "b": None},
    }
    assert_maps(spark, lambda payload: decode_json_object(payload, "ab"), cases)


@few_examples
@given(st.lists(st.none() | st.text(), min_size=50, max_size=100))
def test_json_payload_round_trip(spark, texts):
    def encode(text):
        return encode_json_object(lit(["a"]), array(text))

    expected = [{"a": text} for text in texts]
    assert list(map(json.loads, apply(spark, encode, texts))) == expected
    assert (
        apply(spark, lambda text: decode_json_object(encode(text), "a"), texts)
        == expected
    )

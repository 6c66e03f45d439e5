"""Tests for column-level parsing and transformation functions."""

import uuid
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import frame
from trayline.functions import names, numbers, payloads, text, times
from trayline.reports.preferences import MEAL_DAYPARTS

VALUE_COLUMN = "value"


def assert_evaluates_to(spark, expression, cases, data_type="string"):
    input_df = frame(
        spark, f"{VALUE_COLUMN} {data_type}", [(value,) for value in cases]
    )
    assert dict(input_df.select(VALUE_COLUMN, expression).collect()) == cases


def test_parse_iso_timestamp_applies_offsets_and_truncates_to_milliseconds(spark):
    cases = {
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-03-02T10:00:00.9999999Z": datetime(2026, 3, 2, 10, 0, 0, 999000),
        "2026-03-02T22:00:00.25-03:30": datetime(2026, 3, 3, 1, 30, 0, 250000),
        "2026-03-02T10:00:00+00:00": datetime(2026, 3, 2, 10),
    }
    invalid_inputs = [
        "2026-02-30T10:00:00Z",
        "2026-03-02 10:00:00",
        "2026-03-02",
        "2026-03-02T10:00:00Z\n",
        "",
        None,
    ]
    assert_evaluates_to(
        spark,
        times.parse_iso_timestamp(VALUE_COLUMN),
        cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_twelve_hour_timestamp(spark):
    cases = {
        "03/08/2026 02:30:00 AM": datetime(2026, 3, 8, 2, 30),
        "03/02/2026 12:05:00 AM": datetime(2026, 3, 2, 0, 5),
        "03/02/2026 12:05:00 PM": datetime(2026, 3, 2, 12, 5),
        "02/30/2026 01:00:00 PM": None,
        "03/02/2026 13:00:00 PM": None,
        "3/2/2026 1:00:00 PM": None,
    }
    assert_evaluates_to(
        spark, times.parse_twelve_hour_timestamp(F.col(VALUE_COLUMN)), cases
    )


def test_folder_hour(spark):
    cases = {
        "orders/raw/2026/03/08/02": datetime(2026, 3, 8, 2),
        "orders/raw/2026/13/08/02": None,
        "2026": None,
    }
    assert_evaluates_to(spark, times.folder_hour(VALUE_COLUMN), cases)


def test_dateid_returns_null_for_far_future_timestamps(spark):
    cases = {
        datetime(2026, 3, 8, 2, 59): 2026030802,
        datetime(9999, 1, 1): None,
        None: None,
    }
    assert_evaluates_to(spark, times.dateid(VALUE_COLUMN), cases, "timestamp_ntz")


def test_iso_week_label_uses_the_week_year(spark):
    cases = {
        date(2025, 12, 30): "2601",
        date(2027, 1, 1): "2653",
        date(2009, 3, 1): "0909",
    }
    assert_evaluates_to(spark, times.iso_week_label(VALUE_COLUMN), cases, "date")


def test_daypart_boundaries(spark):
    cases = {
        5: "Late Night",
        6: "Breakfast",
        10: "Breakfast",
        11: "Lunch",
        13: "Lunch",
        14: "Afternoon/Snack",
    }
    cases |= {
        16: "Afternoon/Snack",
        17: "Dinner",
        20: "Dinner",
        21: "Late Night",
        None: None,
    }
    assert_evaluates_to(spark, MEAL_DAYPARTS.of(F.col(VALUE_COLUMN)), cases, "int")


def test_rounded_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    half = 5 * 10**9
    cases = {
        half: Decimal("0.01"),
        half - 1: Decimal("0.00"),
        -half: Decimal("-0.01"),
        None: None,
    }
    assert_evaluates_to(
        spark,
        numbers.rounded_ratio(F.col(VALUE_COLUMN), F.lit(10**12), 10, 2),
        cases,
        "bigint",
    )


def test_parse_payload_accepts_quoted_values_and_isolates_invalid_fields(spark):
    parsed = payloads.parse_payload(
        VALUE_COLUMN, "struct<n string, inner struct<x string>>"
    )
    # The malformed payloads are synthetic test data.
    malformed = [
        '{"n": 1',
        '{"n": 1} trailing',
        '{"n": 1}}',
        "{'n': 1}",
        '[{"n": 1}]',
        '{"n": "many"}',
        "",
        None,
    ]
    cases = {'{"n": 1}': 1, '{"n": "2"}': 2, '{"inner": 5, "n": 3}': 3} | dict.fromkeys(
        malformed
    )
    assert_evaluates_to(spark, parsed["n"].try_cast("int"), cases)


def test_parse_payload_requires_single_json_value_and_scalar_string_fields(spark):
    parsed = payloads.parse_payload(
        VALUE_COLUMN,
        "struct<a string, list array<struct<b string>>, raw string>",
        nested=["raw"],
    )
    # The malformed payloads are synthetic test data.
    cases = {
        '{"a": "x"},{"a": "y"}': None,
        '{"a": "x"}] oops': None,
        '{"a": "x"} ],"more":[1': None,
        '{"a": {"k": 1}}': None,
        '{"a": [1]}': None,
        '{"a": "[1]"}': "[1]",
        '{"list": [{"b": {}}]}': None,
        '{"list": [{"b": "{}"}]}': "{}",
        '{"raw": [1]}': "[1]",
    }
    assert_evaluates_to(
        spark,
        F.coalesce(parsed["a"], F.get(parsed["list"], 0)["b"], parsed["raw"]),
        cases,
    )


def test_join_distinct_values_deduplicates_and_sorts_by_code_point(spark):
    assert_evaluates_to(
        spark,
        text.join_distinct_values(F.split(VALUE_COLUMN, ";")),
        {"b;;é;B;b": "B,b,é", ";": None, None: None},
    )


def test_name_keys_are_normalized_and_token_sorted(spark):
    cases = {
        " Tenders, 6PC!": "6 piece tenders",
        "Iced Tea 20 oz.": "20 iced ounce tea",
        "Slaw slaw Coleslaw": "coleslaw coleslaw coleslaw",
        "20oz Crème x6pc": "20oz crème x6pc",
        "?!": "",
    }
    assert_evaluates_to(
        spark, names.sort_words(names.normalize_name(VALUE_COLUMN)), cases
    )


def test_trigrams_pad_each_word(spark):
    cases = {"ab a": ["  a", " a ", " ab", "ab "], "𠮷": ["  𠮷", " 𠮷 "], "": []}
    assert_evaluates_to(spark, F.sort_array(names.trigrams(VALUE_COLUMN)), cases)


def test_uuid5_matches_standard_library(spark):
    cases = {
        name: str(uuid.uuid5(uuid.NAMESPACE_DNS, name))
        for name in ["", "crème 小", *map(str, range(40))]
    }
    assert_evaluates_to(
        spark, names.uuid5(uuid.NAMESPACE_DNS, F.col(VALUE_COLUMN)), cases
    )

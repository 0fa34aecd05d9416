"""Test column expressions against the standard library. Malformed inputs are synthetic."""

import csv
import io
import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column

from journeykit.functions.csv_records import parse_csv_fields
from journeykit.functions.dates import Calendar, date_key, parse_date
from journeykit.functions.numbers import null_if_not_finite, parse_number, ratio
from journeykit.functions.text import (
    WHITE_SPACE,
    campaign_tag,
    course_name,
    normalize,
    null_if_missing,
)
from journeykit.runtime import create_local_df
from journeykit.sources.schemas import DATE, DOUBLE, INT, MONEY, TEXT, schema

# Each Hypothesis example runs a Spark job, so generate a batch of values per example.
batch_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)


def evaluate(spark, expression: Column, values, data_type=TEXT) -> list:
    df = create_local_df(spark, [(value,) for value in values], schema(x=data_type))
    return [row[0] for row in df.select(expression).collect()]


def assert_maps(spark, expression: Column, cases: dict, data_type=TEXT) -> None:
    assert (
        dict(zip(cases, evaluate(spark, expression, cases, data_type), strict=True))
        == cases
    )


def test_white_space_matches_the_unicode_property():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(WHITE_SPACE)
        == {c for c in map(chr, range(0x110000)) if c.isspace()} - separators
    )


def test_normalize_trims_and_lowercases_unicode_text(spark):
    cases = {
        "\t WEB\xa0": "web",
        WHITE_SPACE + "ÉCOLE": "école",
        "A  B": "a  b",
        None: "",
        " ": "",
    }
    assert_maps(spark, normalize("x"), cases)


def test_blank_campaigns_become_unmapped(spark):
    blank_cases = dict.fromkeys([None, "", " \t"], "(unmapped)")
    assert_maps(
        spark, campaign_tag("x"), {**blank_cases, "(none)": "(none)", " Ab-1 ": "Ab-1"}
    )


def test_course_placeholders_become_unspecified(spark):
    placeholder_cases = dict.fromkeys(
        [None, "", "Select", " Select\xa0", "nan"], "Unspecified"
    )
    assert_maps(
        spark,
        course_name("x"),
        {**placeholder_cases, "select": "select", " Law": "Law"},
    )


def test_null_if_missing_requires_an_exact_token_match(spark):
    cases = {
        "NA": None,
        "": None,
        "None": None,
        None: None,
        " NA": " NA",
        "none": "none",
    }
    assert_maps(spark, null_if_missing("x"), cases)


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2026-02-30",
        "2026-2-3",
        "20260203",
        "2026-02-03 ",
        "2026-02-03\n",
        "2026-02-3\n",
    ]
    invalid += ["2026-02-03T00", "1899-12-31", "0000-00-00", "2026-02-٠٣", "", None]
    valid = {
        text: date.fromisoformat(text)
        for text in ("2024-02-29", "1900-01-01", "9999-12-31")
    }
    assert_maps(spark, parse_date("x"), {**dict.fromkeys(invalid), **valid})


def test_calendar_parses_only_dates_in_range(spark):
    calendar = Calendar(date(2027, 12, 31), days=2)
    cases = {"2027-12-30": None, "2028-01-01": date(2028, 1, 1), "2028-01-02": None}
    assert_maps(spark, calendar.parse("x"), cases)
    assert_maps(spark, date_key("x"), {calendar.first_day: 20271231, None: None}, DATE)


def test_parse_number_returns_null_on_invalid_format_or_overflow(spark):
    invalid_cases = dict.fromkeys(
        ["+1", " 1", "1\n", "1.", ".5", "1e3", "one", "٣", "-", "", None]
    )
    int_cases = {"-007": -7, "2147483647": 2**31 - 1, "2147483648": None, "1.5": None}
    assert_maps(spark, parse_number("x", INT), invalid_cases | int_cases)
    assert_maps(
        spark, parse_number("x", DOUBLE), {**invalid_cases, "1.50": 1.5, "-2": -2.0}
    )


def test_nan_and_infinities_become_null(spark):
    values = [math.nan, math.inf, -math.inf, None, -1.5]
    assert evaluate(spark, null_if_not_finite("x"), values, DOUBLE) == [None] * 4 + [
        -1.5
    ]


amounts = st.decimals(min_value=-(10**15), max_value=10**15, places=2)
# Exact rounding ties, and near-ties that double or decimal division would round incorrectly.
NEAR_HALVES = [
    ("2.01", "2"),
    ("-2.01", "2"),
    ("1", "8"),
    ("3", "8"),
    ("1", "-8"),
    ("5", "0"),
]
NEAR_HALVES += [("124999999999999.99", "1e15"), ("125000000000000.01", "1e15")]


@pytest.mark.parametrize("half_even", [False, True])
@batch_settings
@given(st.lists(st.tuples(amounts, amounts), min_size=30, max_size=30))
def test_ratios_are_rounded_once_from_the_exact_value(spark, half_even, pairs):
    pairs = pairs + [(Decimal(a), Decimal(b)) for a, b in NEAR_HALVES]

    def compute_expected_ratio(a: Decimal, b: Decimal) -> float:
        scaled = 100 * Fraction(a) / Fraction(b)
        rounded_half_up = math.floor(abs(scaled) + Fraction(1, 2)) * (
            1 if scaled > 0 else -1
        )
        return (round(scaled) if half_even else rounded_half_up) / 100

    df = create_local_df(spark, pairs, schema(a=MONEY, b=MONEY))
    actual = [row[0] for row in df.select(ratio("a", "b", 2, half_even)).collect()]
    assert actual == [compute_expected_ratio(a, b) if b else None for a, b in pairs]


@batch_settings
@given(
    st.lists(
        st.lists(st.text('ab ,"\\é', max_size=5), min_size=2, max_size=5), min_size=30
    )
)
def test_parse_csv_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate(spark, parse_csv_fields("x"), buffer.getvalue().splitlines())
        == records
    )


def test_malformed_csv_records_parse_to_null(spark):
    lines = ['a"b,c', '"a"b,c', 'a,"b', 'a, "b"', '"a" ,b', "a\r,b", None]
    assert evaluate(spark, parse_csv_fields("x"), lines) == [None] * len(lines)


def test_very_long_csv_records_are_not_truncated(spark):
    line = '"' + 'x""' * 100_000 + '"' + ",y" * 100_000
    assert evaluate(spark, parse_csv_fields("x"), [line]) == [
        ['x"' * 100_000] + ["y"] * 100_000
    ]

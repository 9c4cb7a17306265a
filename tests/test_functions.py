"""Tests for column expressions against manually computed expected values."""

from datetime import date, timedelta
from itertools import product

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType

from tallyhouse.functions import conversions, dates, measures, segments, text
from tallyhouse.sources.tables import literal_table
from tests.support import collect_rows


@pytest.fixture
def check(spark):
    """Return a helper that applies a column function to typed inputs and asserts each case's expected value."""

    def assert_cases(func, input_types: str, cases: dict):
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        df = literal_table(
            spark,
            inputs,
            ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(input_types.split())),
        )
        results = collect_rows(df.select(func(*map(F.col, df.columns))))
        assert dict(zip(cases, (value for (value,) in results), strict=True)) == cases

    return assert_cases


def test_decode_ignores_case_and_spaces_but_not_tabs(check):
    cases = {
        " f": "Female",
        "M ": "Male",
        "Female": "n/a",
        "\tF": "n/a",
        "": "n/a",
        None: "n/a",
    }
    check(
        lambda code: text.decode(code, {"F": "Female", "M": "Male"}, "n/a"),
        "string",
        cases,
    )
    check(
        lambda code: text.decode(code, {"R": "Road"}),
        "string",
        {"r ": "Road", "X": None, None: None},
    )


def test_standardize_is_case_sensitive(check):
    cases = {"DE ": "Germany", "de": "de", " Peru ": "Peru", " ": "n/a", None: "n/a"}
    check(lambda name: text.standardize(name, {"DE": "Germany"}), "string", cases)


def test_identifier_cleanup_removes_only_exact_prefix_or_separator(check):
    cases = {
        "NASX1": "X1",
        "nasX1": "nasX1",
        " NAS1": " NAS1",
        "NASNAS1": "NAS1",
        "NAS": "",
        None: None,
    }
    check(lambda value: text.strip_prefix(value, "NAS"), "string", cases)
    check(text.remove_separator, "string", {"-K-1 ": "K1 ", "K–1": "K–1", None: None})


def test_prefer_source_returns_fallback_unchanged(check):
    cases = {
        ("Male", "Female"): "Male",
        ("n/a", "F "): "F ",
        (None, ""): "",
        ("n/a", None): "n/a",
    }
    check(text.prefer_source, "string string", cases)


def test_full_name_keeps_separator_when_parts_are_null(check):
    check(
        text.full_name,
        "string string",
        {("Ann", "Lee"): "Ann Lee", ("Ann", None): "Ann ", (None, None): " "},
    )


def test_try_cast_string_to_integer(check):
    valid = {" 12 ": 12, "+007": 7, "-2147483648": -(2**31)}
    invalid = dict.fromkeys(
        ["12.5", "12.", "1e3", "", " ", "\t1", "1\n", "2147483648", "- 1", "٧", None]
    )
    check(
        lambda value: conversions.try_cast_string(value, IntegerType()),
        "string",
        valid | invalid,
    )


def test_try_cast_string_to_date(check):
    valid = {" 2024-02-29 ": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)}
    invalid = dict.fromkeys(
        ["2023-02-29", "2023-2-1", "2023", "2023-01-01 10:00", "0000-01-01", "", None]
    )
    check(
        lambda value: conversions.try_cast_string(value, DateType()),
        "string",
        valid | invalid,
    )


def test_dates_from_integers(check):
    valid = {
        20240229: date(2024, 2, 29),
        20001008: date(2000, 10, 8),
        10000101: date(1000, 1, 1),
    }
    invalid = dict.fromkeys(
        [0, 1234, 9991231, 20230229, 20231301, 20230100, 202301011, -2023011, None]
    )
    check(conversions.date_from_integer, "int", valid | invalid)
    check(
        conversions.is_impossible_date,
        "int",
        {20230230: True, -2023011: True, 20230228: False, 0: False},
    )


def test_amount_and_price_repairs_use_only_raw_values(check):
    cases = {
        (20, 2, 10): [20, 10],
        (None, 2, 10): [20, 10],
        (99, 2, 10): [20, 10],
        (20, 2, -10): [20, 10],
        (25, 2, None): [25, 12],
        (50, 2, 0): [0, 25],
        (-20, 2, -10): [20, -10],
        (None, 2, -10): [20, None],
        (-7, 2, None): [None, -3],
        (20, 0, None): [20, None],
        (1, 100_000, 100_000): [10**10, 100_000],
        (-(2**31), -1, -(2**31)): [-(2**31), 2**31],
    }
    check(
        lambda *raw: F.array(measures.repair_amount(*raw), measures.repair_price(*raw)),
        "int int int",
        cases,
    )


def test_avg_per_order_truncates_and_per_month_does_not(check):
    cases = {(7, 2): 3, (-7, 2): -3, (7, 0): None, (0, 0): 0, (None, 2): None}
    check(
        lambda total, orders: measures.avg_per_order(total, orders, total == 0),
        "bigint bigint",
        cases,
    )
    check(measures.per_month, "bigint int", {(7, 2): 3.5, (7, 0): 7.0, (None, 0): None})


@pytest.mark.parametrize(
    ("lines", "average"),
    [
        ([(5, 2), (2, 1), (9, 0)], 2.3),
        ([(-5, 2), (2, -1)], -2.3),
        ([(1, 3), (1, 3), (1, 3), (0, 1)], 0.3),
        ([(23, 20)], 1.2),
        ([(None, 1), (3, 0), (3, None)], None),
    ],
)
def test_avg_unit_price_rounds_half_away_from_zero(spark, lines, average):
    df = literal_table(spark, lines, "amount bigint, quantity int")
    assert collect_rows(
        df.agg(measures.avg_unit_price(F.col("amount"), F.col("quantity")))
    ) == [(average,)]


def test_completed_months_increments_on_start_day_of_month(check):
    cases = {
        (date(2023, 1, 31), date(2023, 2, 28)): [0, 28],
        (date(2023, 1, 31), date(2023, 3, 1)): [1, 1],
        (date(2023, 1, 15), date(2024, 1, 14)): [11, 30],
        (date(2023, 1, 15), date(2024, 1, 15)): [12, 0],
        (date(2023, 3, 10), date(2023, 1, 20)): [-1, -21],
        (date(2000, 10, 8), date(2000, 11, 8)): [1, 0],
        (None, date(2023, 1, 1)): [None, None],
    }
    check(
        lambda *cols: F.array(dates.completed_months(*cols), dates.day_part(*cols)),
        "date date",
        cases,
    )


def test_date_intervals_match_duckdb_age(spark):
    days = [
        date(2023, 1, 25) + timedelta(days=offset)
        for offset in (*range(70), *range(365, 435))
    ]
    pairs = pa.Table.from_pylist([{"a": a, "b": b} for a, b in product(days, days)])
    expected = duckdb.from_arrow(pairs).select(
        "12 * year(age(b, a)) + month(age(b, a)), day(age(b, a))"
    )
    date_cols = F.col("a"), F.col("b")
    actual_df = spark.createDataFrame(pairs).select(
        dates.completed_months(*date_cols), dates.day_part(*date_cols)
    )
    assert collect_rows(actual_df) == expected.fetchall()


def test_age_increments_on_birthday(check):
    cases = {date(2006, 1, 15): 20, date(2006, 1, 16): 19, None: None}
    check(lambda dob: dates.age_years(dob, date(2026, 1, 15)), "date", cases)


def test_year_before_handles_leap_day():
    assert dates.year_before(date(2024, 2, 29)) == date(2023, 2, 28)


def test_age_and_cost_buckets_include_upper_bound(check):
    oldest = "50 and above"
    check(
        segments.age_group,
        "int",
        {
            19: "Under 20",
            20: "20-29",
            39: "30-39",
            49: "40-49",
            50: oldest,
            None: oldest,
        },
    )
    check(
        lambda age: segments.age_group(age, "Unknown"),
        "int",
        {50: oldest, None: "Unknown"},
    )
    costs = {
        -1: "below 100",
        99: "below 100",
        100: "100-500",
        500: "100-500",
        501: "500-1000",
        1000: "500-1000",
    }
    check(segments.cost_range, "int", costs | {1001: "above 1000", None: "above 1000"})


def test_segment_thresholds(check):
    customers = {
        (12, 5001): "VIP",
        (12, 5000): "Regular",
        (11, 9000): "New",
        (12, None): "New",
        (None, 9000): "New",
    }
    check(segments.customer_segment, "int bigint", customers)
    products = {
        50001: "High-Performer",
        50000: "Mid-Range",
        10000: "Mid-Range",
        9999: "Low-Performer",
    }
    check(segments.product_segment, "bigint", products | {None: "Low-Performer"})

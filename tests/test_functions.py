"""Edge case tests for the column expressions that implement business rules."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support.plans import settings
from tests.support.tables import day
from tillwise.functions import channels, dates, growth, lists, members, money


def evaluate(spark, column, schema: str, inputs) -> list:
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def assert_column_results(spark, column, schema: str, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, column, schema, cases))) == cases


def test_only_exact_store_site_name_is_offline(spark):
    cases = {
        "0": False,
        "0 ": True,
        "00": True,
        "０": True,
        "": True,
        "web": True,
        None: True,
    }
    assert_column_results(spark, channels.is_online(), "website_name string", cases)


def test_parse_date_strict_accepts_only_valid_iso_dates(spark):
    # The malformed strings are synthetic test data.
    invalid_dates = [
        "2023-02-29",
        "2024-1-5",
        "2024-01-05\n",
        " 2024-01-05",
        "2024-01-05T00",
        "0000-01-01",
    ]
    cases = {
        "2024-02-29": day("2024-02-29"),
        **dict.fromkeys([*invalid_dates, "２０２４-01-05", "", None]),
    }
    assert_column_results(
        spark, dates.parse_date_strict(F.col("text")), "text string", cases
    )


def test_hour_of_day_is_null_for_malformed_times(spark):
    # The malformed strings are synthetic test data.
    invalid_times = [
        "24:00:00",
        "9:05",
        "12:60:00",
        "12:00:60",
        "12:00:00\n",
        "12:00:00.5",
        "noon",
        "",
        None,
    ]
    cases = {"00:00:00": 0, "23:59:59": 23, **dict.fromkeys(invalid_times)}
    assert_column_results(spark, dates.hour_of_day(), "time string", cases)


def test_combine_date_time_ignores_daylight_saving(spark):
    cases = {(day("2023-03-12"), "02:30:05"): datetime.datetime(2023, 3, 12, 2, 30, 5)}
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_column_results(
            spark, dates.combine_date_time(), "date date, time string", cases
        )


def test_year_ending_on_leap_day_starts_on_march_first(spark):
    cases = {
        day("2023-02-28"): False,
        day("2023-03-01"): True,
        day("2024-03-01"): False,
    }
    assert_column_results(
        spark, dates.in_year_ending(F.lit(day("2024-02-29"))), "date date", cases
    )


def test_age_rounds_to_nearest_year(spark):
    birth_date = day("1998-08-08")
    cases = {
        (birth_date + datetime.timedelta(n), birth_date): age
        for n, age in ((9307, 25), (9308, 26))
    }
    assert_column_results(spark, members.age_on(), "date date, birth_date date", cases)


def test_age_band_bounds_are_inclusive(spark):
    cases = {
        -1: None,
        0: "<16",
        15: "<16",
        16: "16-25",
        65: "56-65",
        66: ">65",
        150: ">65",
    }
    assert_column_results(
        spark,
        members.age_band(F.col("age")),
        "age int",
        {**cases, 151: None, None: None},
    )


def test_member_is_new_before_and_up_to_thirty_days_after_registration(spark):
    cases = {-400: True, 0: True, 30: True, 31: False, None: False}
    assert_column_results(
        spark, members.is_new_member(F.col("days")), "days int", cases
    )


def test_is_growing_handles_null_zero_and_negative_sales(spark):
    raw_cases = {
        ("100", "150"): True,
        ("100", "149.99"): False,
        ("0.20", "0.30"): True,
        (None, "1.50"): True,
        (None, "1.49"): False,
        ("0.66", None): True,
        (None, None): False,
        ("0", "0.01"): True,
        ("0", None): True,
        ("0", "0"): False,
        ("0", "-1"): False,
        ("-2", "-3"): True,
        ("-2", "3"): False,
    }
    cases = {
        tuple(text and Decimal(text) for text in key): v for key, v in raw_cases.items()
    }
    schema = "previous_sales decimal(28,2), current_sales decimal(28,2)"
    assert_column_results(spark, growth.is_growing(), schema, cases)


def test_share_of_total_requires_positive_total(spark):
    cases = {(1, 4): 0.25, (-1, 4): -0.25, (1, 0): None, (1, -4): None}
    assert_column_results(
        spark, money.share_of_total("part", "whole"), "part int, whole int", cases
    )


def test_list_serialization_round_trip(spark):
    values = [[], [2, 2, 10], [-(2**63), 2**63 - 1], None]
    serialized = lists.format_list("ids")
    assert evaluate(spark, serialized, "ids array<bigint>", values) == [
        str(v or []) for v in values
    ]
    parsed = lists.parse_list(serialized).cast("array<bigint>")
    assert evaluate(spark, parsed, "ids array<bigint>", values) == [
        v or [] for v in values
    ]

"""Tests for number and timestamp parsing, formatting and geospatial functions."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit, struct, timestamp_micros

from quayside.functions import formatting, geo, numbers, times
from tests.building import evaluate

# This local time does not exist in New York, the test session's time zone.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)


def assert_maps(spark, column_fn, cases: dict, data_type: str = "string") -> None:
    assert (
        dict(zip(cases, evaluate(spark, column_fn, cases, data_type), strict=True))
        == cases
    )


def test_parse_integer_accepts_only_in_range_ascii_integers(spark):
    valid = {"7": 7, "+3": 3, "-0": 0, "0" * 30 + "7": 7, "-2147483648": -(2**31)}
    invalid = dict.fromkeys(
        ["2147483648", "7.0", "1_000", "1e3", "\t5", "5\n", "٣", "-", "", None]
    )
    assert_maps(spark, numbers.parse_integer, valid | invalid)


def test_invalid_integers_have_rejection_reason(spark):
    cases = {
        None: "missing",
        "": "missing",
        "9" * 40: "out_of_range",
        "7.5": "not_integer",
        "Count": "not_integer",
    }
    assert_maps(spark, numbers.integer_problem, cases)


def test_parse_float_accepts_only_finite_decimals(spark):
    valid = {"1.5": 1.5, ".5": 0.5, "5.": 5.0, "-1e2": -100.0, "1E-50": 0.0}
    assert_maps(
        spark,
        numbers.parse_float,
        valid | dict.fromkeys(["4e39", "NaN", "Infinity", "2.5f", "0x1p3", "."]),
    )


def test_parse_time_tries_iso_then_epoch_millis(spark):
    valid = {
        "2024": datetime(2024, 1, 1),
        "2024-02-29": datetime(2024, 2, 29),
        "2025-03-09T02:30": DST_GAP_TIME,
        "2024-01-01T00:10+05:30": datetime(2023, 12, 31, 18, 40),
        "2024-12-31T23:59:59.9999999-03:00": datetime(2025, 1, 1, 2, 59, 59, 999999),
        "1741487400000": DST_GAP_TIME,
        "-1": datetime(1969, 12, 31, 23, 59, 59, 999000),
    }
    invalid = dict.fromkeys(
        [
            "2023-02-29",
            "2024-2-3",
            "2024-01-01 10:00",
            "2024-01-01T24:00",
            "2024-01-01Z",
            "9" * 14,
        ]
    )
    assert_maps(spark, times.parse_time, valid | invalid)


def test_time_arithmetic_ignores_session_time_zone(spark):
    def apply_time_functions(ts):
        hour_start = times.from_epoch_micros(times.floor_micros(ts, timedelta(hours=1)))
        hour_earlier = times.add_duration(ts, timedelta(hours=-1))
        instant = timestamp_micros(times.epoch_micros(ts))
        return struct(
            hour_start,
            hour_earlier,
            times.to_utc_ntz(instant),
            times.truncate_to_month(ts),
        )

    before_epoch = datetime(1969, 12, 31, 23, 30)
    cases = {
        DST_GAP_TIME: (
            datetime(2025, 3, 9, 2),
            datetime(2025, 3, 9, 1, 30),
            DST_GAP_TIME,
            date(2025, 3, 1),
        ),
        before_epoch: (
            datetime(1969, 12, 31, 23),
            datetime(1969, 12, 31, 22, 30),
            before_epoch,
            date(1969, 12, 1),
        ),
    }
    assert_maps(spark, apply_time_functions, cases, "timestamp_ntz")


def test_number_formatting_matches_python(spark):
    means = [25.125, 25.375, 2.675, 1234567.891, -0.001, 0.0, -3.5]
    assert_maps(
        spark,
        formatting.with_two_decimals,
        {mean: f"{mean:.2f}" for mean in means},
        "double",
    )
    totals = [0, 999, -1000, 2**63 - 1]
    assert_maps(
        spark,
        formatting.with_thousands,
        {total: f"{total:,}" for total in totals},
        "bigint",
    )


def test_distance_km_handles_antimeridian_and_antipode(spark):
    km_per_degree = math.pi * geo.EARTH_RADIUS_KM / 180
    actual = evaluate(
        spark,
        lambda lon: geo.distance_km(lit(0.0), lon, 0.0, 179.5),
        [179.5, -179.5, -0.5],
        "double",
    )
    assert actual == pytest.approx([0.0, km_per_degree, 180 * km_per_degree])


def test_grid_cell_index_rounds_down(spark):
    assert_maps(
        spark,
        lambda lat: geo.grid_cell_index(lat, 0.5),
        {-0.1: -1, 0.0: 0, 0.49: 0, 0.5: 1, 90.0: 180},
        "double",
    )

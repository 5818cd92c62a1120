"""Edge-case tests for column expressions."""

import math
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from duskwatt.functions.columns import truncate_to_integer
from duskwatt.functions.dates import iso_date, recorded_day, report_month
from duskwatt.functions.energy import energy_kwh, round_kwh, whole_kwh
from duskwatt.functions.geo import EARTH_RADIUS_M, bearing, distance_m, has_position
from duskwatt.functions.text import (
    account_number,
    bounded_string,
    match_key,
    starts_with,
    trimmed_length,
)
from duskwatt.operators.staging import split_circuit
from duskwatt.sources.tables import create_local_dataframe


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            value
            for (value,) in create_local_dataframe(spark, rows, schema)
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def test_match_key_only_lowercases_and_trims_trailing_spaces(evaluate):
    texts = ["Ab  ", " Ab", "Ab\t", "FAÇADE", "  ", None]
    assert evaluate(match_key("t"), "t string", texts) == [
        "ab",
        " ab",
        "ab\t",
        "façade",
        "",
        None,
    ]
    assert evaluate(trimmed_length("t"), "t string", texts) == [2, 3, 3, 6, 0, None]


@pytest.mark.parametrize(
    ("prefix", "ignore_case", "expected"),
    [
        ("zz", True, [True, True, True, False, False, None]),
        ("zz", False, [True, False, True, False, False, None]),
        ("zzLamp", True, [False, True, False, False, False, None]),
    ],
)
def test_starts_with_matches_prefix(evaluate, prefix, ignore_case, expected):
    texts = ["zz1", "ZzLAMP7", "zzlam", " zz", "z", None]
    assert (
        evaluate(starts_with("t", prefix, ignore_case), "t string", texts) == expected
    )


def test_bounded_string_truncates_by_code_point(evaluate):
    assert evaluate(bounded_string("t", 2), "t string", ["😀é1", "a", None]) == [
        "😀é",
        "a",
        None,
    ]
    assert evaluate(bounded_string("n", 50), "n int", [-1234567]) == ["-1234567"]


def test_account_number_treats_null_part_as_empty(evaluate):
    rows = [("A1", 7), (None, 7), ("A1 ", None), (None, None)]
    assert evaluate(account_number(), "tag_number string, object_id_1 long", rows) == [
        "A1-7",
        "-7",
        "A1 -",
        "-",
    ]


def test_missing_circuit_parts_are_null_not_empty(spark):
    expected = [
        ("21B4 ", "21", "B4"),
        ("21 ", "21", None),
        ("7 ", None, None),
        ("2 X", "2 ", "X"),
        (None, None, None),
    ]
    circuits_df = create_local_dataframe(
        spark, [row[:1] for row in expected], "circuit string"
    )
    assert split_circuit(circuits_df).collect() == expected


def test_sentinel_date_is_kept_by_iso_date_and_nulled_by_recorded_day(evaluate):
    timestamps = [datetime(1900, 1, 1, 8), datetime(2025, 3, 9, 23, 59), None]
    assert evaluate(iso_date("t"), "t timestamp_ntz", timestamps) == [
        "1900-01-01",
        "2025-03-09",
        None,
    ]
    assert evaluate(recorded_day("t"), "t timestamp_ntz", timestamps) == [
        None,
        date(2025, 3, 9),
        None,
    ]


def test_counts_are_truncated_and_overflow_fails(evaluate):
    assert evaluate(
        truncate_to_integer("n"), "n decimal(19,5)", [Decimal("2.9"), Decimal("-2.9")]
    ) == [2, -2]
    with pytest.raises(ArithmeticException):
        evaluate(truncate_to_integer("n"), "n decimal(19,5)", [Decimal(2**31)])


def test_integer_energy_matches_exact_decimal_arithmetic(evaluate):
    rng = Random(0)
    rows = [
        (rng.randint(-1000, 1000), rng.randint(-(10**9), 10**9)) for _ in range(2000)
    ]
    rows += [
        (watts, ticks)
        for watts in (-5, -1, 0, 1, 5)
        for ticks in (-15_000_000, 4_999_999, 5_000_000, 1_000_000)
    ]
    exact_kwh = [Decimal(watts * ticks) / 10**7 for watts, ticks in rows]
    assert evaluate(energy_kwh("w", "t"), "w int, t long", rows) == exact_kwh
    assert evaluate(whole_kwh("w", "t"), "w int, t long", rows) == [
        kwh.quantize(1, ROUND_HALF_UP) for kwh in exact_kwh
    ]


def test_energy_does_not_overflow_when_product_exceeds_64_bits(evaluate):
    assert evaluate(
        whole_kwh("w", "t"), "w int, t long", [(1000, 10**18 + 5000)]
    ) == [10**14 + 1]


def test_rounding_is_half_away_from_zero_and_matches_spark_round(evaluate):
    values = [0.5, 1.5, 2.5, -0.5, -2.5, 0.49999999999999994, 0.145 * 100, 14.5, None]
    assert evaluate(round_kwh("x"), "x double", values) == [
        1,
        2,
        3,
        -1,
        -3,
        0,
        14,
        15,
        None,
    ]
    assert evaluate(round_kwh("x"), "x double", values) == evaluate(
        F.round("x"), "x double", values
    )


def test_report_month_uses_override_or_utc_month_of_run_start():
    evening_in_february = datetime(
        2025, 2, 28, 22, tzinfo=timezone(timedelta(hours=-5))
    )
    assert report_month(run_at=evening_in_february) == 3
    assert report_month(run_at=datetime(2025, 2, 28, 22)) == 2
    assert report_month(" 07", evening_in_february) == 7
    assert 1 <= report_month() <= 12


@pytest.mark.parametrize("override", [0, 13, -1, "abc", "", 2.5, True])
def test_report_month_rejects_invalid_override(override):
    with pytest.raises(ValueError, match="from 1 to 12"):
        report_month(override)


def test_distances_and_bearings(evaluate):
    schema = "a double, b double, c double, d double"
    degree_m = math.radians(EARTH_RADIUS_M)
    point_pairs = [
        (30.0, 5.0, 31.0, 5.0),
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 20.0, -10.0, -160.0),
        (1.0, 1.0, 1.0, 1.0),
    ]
    assert evaluate(distance_m(*"abcd"), schema, point_pairs) == pytest.approx(
        [degree_m, degree_m, 180 * degree_m, 0]
    )
    assert evaluate(bearing(*"abcd"), schema, point_pairs[:2]) == pytest.approx([0, 90])


def test_has_position_accepts_only_valid_coordinates(evaluate):
    positions = [
        (90.0, -180.0),
        (0.0, 1.0),
        (0.0, 0.0),
        (-119.0, 30.0),
        (math.nan, 1.0),
    ]
    assert evaluate(has_position(), "latitude double, longitude double", positions) == [
        True,
        True,
        False,
        False,
        False,
    ]

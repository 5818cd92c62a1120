"""Tests for darkness hours computed from solar position."""

import pytest

from duskwatt.schemas import DARKNESS_DAILY
from duskwatt.spatial.almanac import build_darkness_profile


def nights(spark, latitude):
    return {
        (month, day): float(hours)
        for month, day, hours in build_darkness_profile(spark, latitude).collect()
    }


def test_profile_matches_seed_schema_and_excludes_leap_day(spark):
    assert build_darkness_profile(spark, 0.0).schema.toNullable() == DARKNESS_DAILY
    hours_by_day = nights(spark, 0.0)
    assert len(hours_by_day) == 365 and (2, 29) not in hours_by_day


@pytest.mark.parametrize(
    ("latitude", "june", "december"),
    [
        # Published solstice day lengths as (hours, minutes) for London, Sydney and the equator.
        (51.51, (16, 38), (7, 50)),
        (-33.87, (9, 54), (14, 25)),
        (0.0, (12, 7), (12, 7)),
    ],
)
def test_solstice_darkness_is_accurate_to_two_minutes(spark, latitude, june, december):
    hours_by_day = nights(spark, latitude)
    expected = [24 - hours - minutes / 60 for hours, minutes in (june, december)]
    assert [hours_by_day[6, 21], hours_by_day[12, 21]] == pytest.approx(
        expected, abs=2 / 60
    )


def test_polar_solstice_darkness_is_0_or_24_hours(spark):
    hours_by_day = nights(spark, 90.0)
    assert (hours_by_day[6, 21], hours_by_day[12, 21]) == (0, 24)


def test_rejects_out_of_range_latitude(spark):
    with pytest.raises(ValueError, match="from -90 to 90"):
        build_darkness_profile(spark, -119.8)

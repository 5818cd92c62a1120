"""Coordinate, distance and night-length calculations using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from duskwatt.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0

# Fourier series for solar declination over the year, in radians (Spencer, 1971): the cosine and sine
# coefficients of harmonics 0 to 3.
DECLINATION_SERIES = (
    (0.006918, 0.0),
    (-0.399912, 0.070257),
    (-0.006758, 0.000907),
    (-0.002697, 0.00148),
)

# Angle of the sun's centre below the horizon at sunset, accounting for its apparent radius and refraction.
SUNSET_DEGREES = 0.833


def has_position(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check that coordinates are in range and are not the (0, 0) sentinel for "unknown"."""
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def distance_m(
    latitude: ColumnOrName,
    longitude: ColumnOrName,
    other_latitude: ColumnOrName,
    other_longitude: ColumnOrName,
) -> Column:
    """Compute great-circle distance in metres with the haversine formula, which is stable down to millimetres."""
    sin_half_dlat = F.sin(
        F.radians(as_column(other_latitude) - as_column(latitude)) / 2
    )
    sin_half_dlon = F.sin(
        F.radians(as_column(other_longitude) - as_column(longitude)) / 2
    )
    cos_lat_product = F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude))
    half_chord = F.sqrt(
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    # For antipodal points, rounding error can push the half chord above 1, where asin returns NaN.
    return F.nanvl(F.asin(half_chord), F.pi() / 2) * (2 * EARTH_RADIUS_M)


def bearing(
    latitude: ColumnOrName,
    longitude: ColumnOrName,
    other_latitude: ColumnOrName,
    other_longitude: ColumnOrName,
) -> Column:
    """Compute the initial bearing to the other point, in degrees clockwise from north (-180 to 180)."""
    lat1 = F.radians(latitude)
    lat2 = F.radians(other_latitude)
    dlon = F.radians(as_column(other_longitude) - as_column(longitude))
    north_component = F.cos(lat1) * F.sin(lat2) - F.sin(lat1) * F.cos(lat2) * F.cos(
        dlon
    )
    return F.degrees(F.atan2(F.sin(dlon) * F.cos(lat2), north_component))


def to_earth_centred(latitude: ColumnOrName, longitude: ColumnOrName) -> list[Column]:
    """Convert to Earth-centred (ECEF) x, y, z in metres, avoiding discontinuities at the antimeridian and poles."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    axis_distance = F.cos(lat_rad) * EARTH_RADIUS_M
    return [
        axis_distance * F.cos(lon_rad),
        axis_distance * F.sin(lon_rad),
        F.sin(lat_rad) * EARTH_RADIUS_M,
    ]


def night_hours(latitude: ColumnOrName, day_of_year: ColumnOrName) -> Column:
    """Compute the hours from sunset to sunrise: 0 during polar day and 24 during polar night."""
    angle = (as_column(day_of_year) - 1) * (2 * math.pi / 365)
    declination = sum(
        a * F.cos(n * angle) + b * F.sin(n * angle)
        for n, (a, b) in enumerate(DECLINATION_SERIES)
    )
    lat_rad = F.radians(latitude)
    numerator = math.sin(math.radians(SUNSET_DEGREES)) + F.sin(lat_rad) * F.sin(
        declination
    )
    half_night_cosine = numerator / (F.cos(lat_rad) * F.cos(declination))
    return F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), half_night_cosine))) * (
        24 / math.pi
    )

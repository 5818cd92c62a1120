"""Compute darkness hours from solar geometry, for locations with no almanac or areas too large for a single one."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duskwatt.functions.columns import total
from duskwatt.functions.energy import draw_kw
from duskwatt.functions.geo import has_position, night_hours
from duskwatt.operators.joins import cross_join_calendar, splittable_join
from duskwatt.rules import DEFAULT_RULES, Rules
from duskwatt.schemas import DARKNESS_DAILY

# The reference year is arbitrary, as long as it is not a leap year.
_NEW_YEAR, _DAYS = date(2001, 1, 1), 365

# Lights are grouped into latitude bands about 11 km wide, within which night length varies by about a minute.
_BANDS_PER_DEGREE = 10


def _nightly_darkness_hours(locations_df: DataFrame) -> DataFrame:
    """Explode each row into one row per night of the year, with the `darkness_hours` for its `latitude`."""
    day = F.date_add(F.lit(_NEW_YEAR), F.col("day_of_year") - 1)
    return locations_df.withColumn(
        "day_of_year", F.explode(F.sequence(F.lit(1), F.lit(_DAYS)))
    ).select(
        *locations_df.columns,
        F.month(day).cast("short").alias("month_num"),
        F.dayofmonth(day).cast("short").alias("day_num"),
        night_hours("latitude", "day_of_year").alias("darkness_hours"),
    )


def build_darkness_profile(spark: SparkSession, latitude: float) -> DataFrame:
    """Build a `darkness_daily` profile for a latitude, with hours rounded to the nearest minute."""
    if not -90 <= latitude <= 90:
        raise ValueError(f"A latitude lies from -90 to 90, which {latitude} does not")
    nights_df = _nightly_darkness_hours(
        spark.range(1).select(F.lit(latitude).alias("latitude"))
    )
    return nights_df.withColumn(
        "darkness_hours", F.round(F.col("darkness_hours") * 60) / 60
    ).to(DARKNESS_DAILY)


def almanac_bias(
    street_lights_df: DataFrame, almanac_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each substation's unrounded monthly kWh using almanac hours and latitude-based darkness hours.

    Lights without valid coordinates fall back to the almanac hours.
    """
    band = F.when(has_position(), F.floor(F.col("latitude") * _BANDS_PER_DEGREE + 0.5))
    load_df = street_lights_df.groupBy(
        rules.key("substation").alias("substation_key"), band.alias("band")
    ).agg(total(draw_kw(rules)).alias("load_kw"))
    max_band = 90 * _BANDS_PER_DEGREE
    bands_df = load_df.sparkSession.range(-max_band, max_band + 1).selectExpr(
        "id AS band", f"id / {_BANDS_PER_DEGREE} AS latitude"
    )
    local_hours_df = (
        _nightly_darkness_hours(bands_df)
        .groupBy("band", "month_num")
        .agg(F.sum("darkness_hours").alias("local_hours"))
    )
    load_kw = F.col("load_kw")
    almanac_hours = F.col("monthly_darkness_hours")
    return (
        splittable_join(
            cross_join_calendar(load_df, almanac_df),
            local_hours_df,
            ["band", "month_num"],
            "left",
        )
        .groupBy("substation_key", "month_num")
        .agg(
            F.sum(load_kw * almanac_hours).alias("almanac_kwh"),
            F.sum(load_kw * F.coalesce("local_hours", almanac_hours)).alias(
                "local_kwh"
            ),
        )
        .withColumn("bias", F.try_divide("almanac_kwh", "local_kwh") - 1)
    )

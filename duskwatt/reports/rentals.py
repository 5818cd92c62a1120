"""Rental-light energy by connection, customer location, rate and class.

`rentals` always holds the active connections with their wattage, as returned by `LightingModel.rentals`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskwatt.functions.columns import total
from duskwatt.functions.energy import hour_ticks
from duskwatt.functions.text import match_key
from duskwatt.operators.estimates import estimate_rentals, lookup_wattage, rental_kwh
from duskwatt.operators.joins import splittable_join
from duskwatt.operators.ordering import with_preceding_sums
from duskwatt.sources.scratch import materialize

# Annual totals are ranked in bands of 2 ** 16 kWh, so no task sorts more than that many distinct values.
_KWH_BAND_BITS = 16


def build_year_workbook(rentals: DataFrame, darkness_monthly: DataFrame) -> DataFrame:
    """Return each rental row with twelve monthly kWh columns and an annual total. Duplicates are preserved."""
    kwh_columns = {month: f"kwh_{month:02d}" for month in range(1, 13)}
    ticks = hour_ticks("monthly_darkness_hours")
    pivoted_ticks = darkness_monthly.agg(
        F.struct(
            *(
                F.max(F.when(F.col("month_num") == month, ticks)).alias(name)
                for month, name in kwh_columns.items()
            )
        )
    )
    wide = rentals.withColumn("year", pivoted_ticks.scalar()).select(
        "location_id",
        "equipment_id",
        "rate1",
        "fixed_mult",
        "wattage",
        *(
            rental_kwh(ticks=f"year.{name}").alias(name)
            for name in kwh_columns.values()
        ),
    )
    sum_expr = " + ".join(f"coalesce({name}, 0L)" for name in kwh_columns.values())
    return wide.withColumn(
        "annual_kwh",
        F.when(F.coalesce(*kwh_columns.values()).isNotNull(), F.expr(sum_expr)),
    )


def rank_locations(rentals: DataFrame, darkness_monthly: DataFrame) -> DataFrame:
    """Rank locations by descending annual kWh and compute their cumulative share of total energy.

    Ranks are computed on the distinct totals and joined back to avoid a global sort of the locations.
    """
    keyed_rentals = rentals.withColumn("location_key", match_key("location_id")).dropna(
        subset="location_key"
    )
    annual = materialize(
        estimate_rentals(keyed_rentals, darkness_monthly)
        .groupBy("location_key")
        .agg(total("est_kwh").alias("annual_kwh"))
    )
    histogram = annual.groupBy("annual_kwh").agg(
        F.count("*").alias("locations"), F.sum("annual_kwh").alias("kwh")
    )
    cumulative = with_preceding_sums(
        histogram,
        keys=[],
        order=[F.desc("annual_kwh")],
        band=-F.shiftright("annual_kwh", _KWH_BAND_BITS),
        locations_above=F.col("locations"),
        kwh_above=F.col("kwh"),
    )
    share = F.try_divide(
        F.col("kwh_above") + F.col("kwh"), annual.agg(F.sum("annual_kwh")).scalar()
    )
    ranks = cumulative.select(
        "annual_kwh",
        (F.col("locations_above") + 1).alias("kwh_rank"),
        share.alias("cumulative_share"),
    )
    return splittable_join(annual, ranks, ["annual_kwh"])


def rate_class_summary(estimates: DataFrame) -> DataFrame:
    """Aggregate a month's connections, exact distinct locations, lights and kWh over a cube of rate and class."""
    per_location = estimates.groupBy(
        match_key("rate1").alias("rate_key"),
        match_key("equip_class").alias("class_key"),
        match_key("location_id").alias("location_key"),
    ).agg(
        F.count("*").alias("connections"),
        F.sum("fixed_mult").alias("lights"),
        F.sum("est_kwh").alias("kwh"),
    )
    grain = F.elt(
        (F.grouping_id() + 1).cast("int"),
        *map(F.lit, ("rate_class", "rate", "class", "total")),
    )
    summary = per_location.cube("rate_key", "class_key").agg(
        grain.alias("grain"),
        F.sum("connections").alias("connections"),
        F.count_distinct("location_key").alias("locations"),
        total("lights").alias("lights"),
        total("kwh").alias("total_kwh"),
    )
    return summary.select(
        "grain",
        "rate_key",
        "class_key",
        "connections",
        "locations",
        "lights",
        "total_kwh",
    )


def estimate_led_savings(
    connection_info: DataFrame,
    rate_wattage: DataFrame,
    darkness_monthly: DataFrame,
    month: int,
) -> DataFrame:
    """Estimate the annual kWh saved per rate by converting non-LED lamps to LED.

    The replacement is the lowest-wattage LED with the same nominal wattage; rates without one are excluded.
    `lights` is the light count for `month`.
    """
    is_led = F.coalesce(match_key("light_type").startswith("led"), F.lit(False))
    replacements = (
        rate_wattage.filter(is_led & (F.col("wattage") > 0))
        .groupBy("nominal_wattage")
        .agg(F.min("wattage").alias("led_wattage"))
    )
    convertible = rate_wattage.filter(~is_led).join(replacements, "nominal_wattage")
    # Connections with the same rate and light count have identical estimates, so compute them once per group.
    connection_counts = connection_info.groupBy(
        match_key("rate1").alias("rate1"), "fixed_mult"
    ).count()
    with_wattage = lookup_wattage(
        connection_counts, convertible, columns=("wattage", "led_wattage")
    )
    num_connections = F.col("count")
    return (
        estimate_rentals(with_wattage, darkness_monthly)
        .filter(F.col("est_kwh").isNotNull())
        .groupBy(F.col("rate1").alias("rate_key"))
        .agg(
            total(
                F.when(
                    F.col("month_num") == month, num_connections * F.col("fixed_mult")
                )
            ).alias("lights"),
            F.sum(num_connections * F.col("est_kwh")).alias("current_kwh"),
            F.sum(num_connections * rental_kwh("led_wattage")).alias("led_kwh"),
        )
        .withColumn("saved_kwh", F.col("current_kwh") - F.col("led_kwh"))
    )

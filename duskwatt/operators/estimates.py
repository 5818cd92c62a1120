"""Monthly kWh estimates for rental connections and street lights.

Estimates always cover a full calendar month, independent of year. They are never filtered or prorated by date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskwatt.functions.columns import ColumnOrName, as_column, truncate_to_integer
from duskwatt.functions.energy import (
    TICKS_PER_HOUR,
    guarded_fallback,
    hour_ticks,
    round_kwh,
    whole_kwh,
)
from duskwatt.operators.joins import cross_join_calendar, splittable_join
from duskwatt.operators.rates import CONNECTION_INFO
from duskwatt.rules import DEFAULT_RULES, Rules

RENTAL_MONTHLY_KWH = [*CONNECTION_INFO, "wattage", "month_num", "est_kwh"]

STREET_MONTHLY_KWH = [
    "object_id_1",
    "tag_number",
    "subtype_cd",
    "light_type",
    "date_installed",
    "substation",
    "feeder",
    "wattage",
    "month_num",
    "est_kwh",
]


def darkness_monthly(darkness_daily: DataFrame) -> DataFrame:
    """Sum the exact darkness hours for each month in the daily profile."""
    hours = F.sum("darkness_hours").cast("decimal(8,4)")
    return darkness_daily.groupBy("month_num").agg(
        hours.alias("monthly_darkness_hours")
    )


def expand_months(df: DataFrame, monthly_darkness: DataFrame) -> DataFrame:
    """Repeat each row for every month in `monthly_darkness`, adding `month_num` and its darkness as `ticks`."""
    return cross_join_calendar(
        df,
        monthly_darkness.select(
            "month_num", hour_ticks("monthly_darkness_hours").alias("ticks")
        ),
    )


def lookup_wattage(
    connections: DataFrame,
    rate_wattage: DataFrame,
    rules: Rules = DEFAULT_RULES,
    columns: tuple[str, ...] = ("wattage",),
) -> DataFrame:
    """Left join `columns` from the wattage lookup, matching the connection's `rate1` to `bill_rate`.

    Unmatched rates yield nulls. Duplicate lookup rates yield duplicate rows, which the grain check reports.
    """
    lookup_df = rate_wattage.select(rules.key("bill_rate").alias("_rate"), *columns)
    keyed_df = connections.withColumn("_rate", rules.key("rate1"))
    return splittable_join(keyed_df, lookup_df, ["_rate"], "left").drop("_rate")


def rental_kwh(
    watts: ColumnOrName = "wattage", ticks: ColumnOrName = "ticks"
) -> Column:
    """Compute integer kWh for all `fixed_mult` lamps of a connection, rounding once. Any null input yields null."""
    return truncate_to_integer(whole_kwh(watts, as_column(ticks) * F.col("fixed_mult")))


def estimate_rentals(connections: DataFrame, monthly_darkness: DataFrame) -> DataFrame:
    """Expand each row by month and add `est_kwh`. Requires only the `wattage` and `fixed_mult` columns."""
    return expand_months(connections, monthly_darkness).withColumn(
        "est_kwh", rental_kwh()
    )


def filter_subtype(lights: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter the inventory to street lights. Rental lights are estimated from billing data instead."""
    return lights.filter(rules.is_street_light())


def measured_kwh() -> Column:
    """Compute monthly kWh from the measured power draw. The result is a double because `kwh_hr` is a double."""
    return F.col("kwh_hr") * (F.col("ticks") / TICKS_PER_HOUR)


def estimate_street_lights(
    lights: DataFrame, monthly_darkness: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Expand each row by month and add `est_kwh`. Requires only the `kwh_hr` and `wattage` columns."""
    kwh = guarded_fallback(
        round_kwh(measured_kwh()), whole_kwh("wattage", "ticks"), rules
    )
    return expand_months(lights, monthly_darkness).withColumn(
        "est_kwh", truncate_to_integer(kwh)
    )

"""System-wide unmetered energy totals and estimate distributions for rental and street lights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duskwatt.functions.columns import total
from duskwatt.functions.energy import energy_kwh, guarded_fallback
from duskwatt.operators.estimates import (
    estimate_rentals,
    estimate_street_lights,
    measured_kwh,
)
from duskwatt.operators.marts import RENTAL, STREET
from duskwatt.plans.model import LightingModel


def count_estimates(model: LightingModel) -> DataFrame:
    """Return rounded and unrounded monthly estimates for both populations, each with its source row `count`.

    Lights are pre-aggregated by the formula's inputs and estimated once per group, which avoids
    cross joining the full tables with all twelve months.
    """
    darkness_monthly = model.darkness()
    rental = estimate_rentals(
        model.rentals.groupBy("wattage", "fixed_mult").count(), darkness_monthly
    )
    street = estimate_street_lights(
        model.street_lights.groupBy("kwh_hr", "wattage").count(),
        darkness_monthly,
        model.rules,
    )
    rental_exact = energy_kwh("wattage", F.col("ticks") * F.col("fixed_mult"))
    street_exact = guarded_fallback(
        measured_kwh(), energy_kwh("wattage", "ticks"), model.rules
    )
    common_columns = ["month_num", "count", "est_kwh"]
    return rental.select(
        F.lit(RENTAL).alias("population"),
        *common_columns,
        rental_exact.cast("double").alias("exact_kwh"),
    ).union(street.select(F.lit(STREET), *common_columns, street_exact))


def monthly_totals(estimate_counts: DataFrame) -> DataFrame:
    """Compute monthly (rounded and unrounded) and year-to-date energy for each population and for `all`."""
    row_count = F.col("count")
    totals = (
        estimate_counts.withColumn(
            "population", F.explode(F.array("population", F.lit("all")))
        )
        .groupBy("population", "month_num")
        .agg(
            F.sum(row_count).alias("row_count"),
            total(F.when(F.col("est_kwh").isNull(), row_count)).alias("missing_kwh"),
            total(row_count * F.col("est_kwh")).alias("total_kwh"),
            total(row_count * F.col("exact_kwh")).alias("unrounded_kwh"),
        )
    )
    year_to_date = F.sum("total_kwh").over(
        Window.partitionBy("population").orderBy("month_num")
    )
    return totals.withColumn("year_to_date_kwh", year_to_date)


def kwh_quantiles(
    estimate_counts: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the minimum, maximum and percentiles of the estimates per population and month.

    Estimates are low-cardinality integer kWh values, so a histogram is as compact as a sketch
    and gives exact percentiles.
    """
    group_keys = ["population", "month_num"]
    window = Window.partitionBy(*group_keys)
    histogram = (
        estimate_counts.filter(F.col("est_kwh").isNotNull())
        .groupBy(*group_keys, "est_kwh")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "estimates": F.sum("count").over(window),
                "up_to": F.sum("count").over(window.orderBy("est_kwh")),
            }
        )
    )
    percentile_exprs = [
        F.min(
            F.when(
                F.col("up_to") * 100 >= F.col("estimates") * percent, F.col("est_kwh")
            )
        ).alias(f"p{percent}_kwh")
        for percent in percentiles
    ]
    return histogram.groupBy(*group_keys, "estimates").agg(
        F.min("est_kwh").alias("min_kwh"),
        *percentile_exprs,
        F.max("est_kwh").alias("max_kwh"),
    )

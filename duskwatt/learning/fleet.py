"""Disconnection risk and light count forecasts for the rental fleet."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duskwatt.operators.joins import splittable_join
from duskwatt.operators.rates import PAIR_KEY_COLUMNS
from duskwatt.operators.stays import get_class_keys, build_service_periods
from duskwatt.sources.scratch import materialize

_SERVICE_PERIOD_KEYS = [*PAIR_KEY_COLUMNS, "start_day"]
_RISK_FACTORS = ["class_key", "age_band", "size_band"]

# Pseudo-count added to both observed and expected disconnections when estimating a factor. This smoothing
# shrinks rare classes toward the average.
_PRIOR_DISCONNECTIONS = 2.0


def _build_risk_set(periods: DataFrame, year: int) -> DataFrame:
    """Return service periods active at the start of `year`, with features as of then and whether they ended in it."""
    year_start = F.lit(date(year, 1, 1))
    return periods.filter(
        (F.col("start_day") < year_start)
        & (F.coalesce("end_day", year_start) >= year_start)
    ).select(
        *_SERVICE_PERIOD_KEYS,
        F.coalesce(F.year("end_day") == year, F.lit(False)).alias("disconnected"),
        "class_key",
        F.floor(F.log2(1 + F.datediff(year_start, "start_day") / 180)).alias(
            "age_band"
        ),
        F.floor(F.log2("lights")).alias("size_band"),
    )


def disconnection_risk(
    connections: DataFrame, equipment: DataFrame, year: int
) -> DataFrame:
    """Predict each connection's disconnection risk in `year` from the prior year, alongside the actual outcome.

    The hazard is a base rate multiplied by factors for class, age and light count. Factors are fitted in
    sequence, each as the ratio of observed disconnections to those expected from the preceding factors.
    """
    periods = (
        build_service_periods(connections)
        .dropna(subset=_SERVICE_PERIOD_KEYS)
        .groupBy(*_SERVICE_PERIOD_KEYS)
        .agg(
            F.count("*").alias("rows"),
            F.max("end_day").alias("end_day"),
            F.max("lights").alias("lights"),
        )
        .filter(F.col("rows") == 1)
    )
    periods = materialize(
        splittable_join(periods, get_class_keys(equipment), ["equipment_key"], "left")
    )
    train = _build_risk_set(periods, year - 1)
    test = _build_risk_set(periods, year)

    # Include the test rows with zero weight so that combinations unseen in training also get a hazard.
    exposure = train.select(
        *_RISK_FACTORS,
        F.lit(1).alias("exposed"),
        F.col("disconnected").cast("int").alias("ended"),
    )
    strata = (
        exposure.union(test.select(*_RISK_FACTORS, F.lit(0), F.lit(0)))
        .groupBy(*_RISK_FACTORS)
        .agg(F.sum("exposed").alias("exposed"), F.sum("ended").alias("ended"))
    )
    base_rate = train.agg((F.count_if("disconnected") + 1) / (F.count("*") + 2))
    strata = strata.withColumn("hazard", base_rate.scalar())
    for factor in _RISK_FACTORS:
        window = Window.partitionBy(factor)
        observed = F.sum("ended").over(window)
        expected = F.sum(F.col("exposed") * F.col("hazard")).over(window)
        ratio = (observed + _PRIOR_DISCONNECTIONS) / (expected + _PRIOR_DISCONNECTIONS)
        strata = strata.withColumn("hazard", F.col("hazard") * ratio)

    risks = strata.select(
        *_RISK_FACTORS, F.round(1 - F.exp(-F.col("hazard")), 8).alias("risk")
    )
    return splittable_join(test, risks, _RISK_FACTORS, nulls_match=True).drop(
        *_RISK_FACTORS
    )


def forecast_fleet(
    fleet: DataFrame, first_month: date, trend_months: int = 60
) -> DataFrame:
    """Forecast light counts per class from `first_month` onward using earlier months, alongside the actuals.

    `fleet` is a gapless monthly series per class. Lights stay connected for years, so it is modelled as a random
    walk with drift: the last observed level is extrapolated by the average monthly change over `trend_months`.
    """
    horizon = (
        (F.year("month_start") - first_month.year) * 12
        + F.month("month_start")
        - first_month.month
        + 1
    )
    series = fleet.withColumn("ahead", horizon).filter(F.col("ahead") >= -trend_months)
    history = F.when(F.col("ahead") <= 0, F.struct("ahead", "lights"))
    earliest, latest = (
        agg_func(history).over(Window.partitionBy("class_key"))
        for agg_func in (F.min, F.max)
    )
    drift = F.zeroifnull(
        F.try_divide(
            latest["lights"] - earliest["lights"], latest["ahead"] - earliest["ahead"]
        )
    )
    forecast = F.greatest(F.lit(0.0), latest["lights"] + drift * F.col("ahead"))
    return (
        series.withColumn("forecast_lights", forecast)
        .filter(F.col("ahead") > 0)
        .select(
            "class_key",
            "month_start",
            F.col("lights").alias("actual_lights"),
            "forecast_lights",
        )
    )

"""Queries that run the models on a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duskwatt.defaults import AS_OF, LAST_FULL_YEAR, REPORT_MONTH
from duskwatt.learning import fleet, lamps
from duskwatt.plans.model import LightingModel
from duskwatt.reports.queries import connected_lights_by_month
from duskwatt.sources.tables import read_lighting, read_table


def impute_lamp_wattage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every light's wattage, to impute it for lights that would otherwise get no estimate."""
    return lamps.impute_wattage(read_table(spark, data_dir, "street_lights"))


def unestimated_street_energy(
    spark: SparkSession, data_dir: str, month: int = REPORT_MONTH
) -> DataFrame:
    """Impute monthly energy use per substation for street lights that have no estimate."""
    month_darkness = LightingModel.from_folder(spark, data_dir).darkness(month)
    return lamps.unestimated_energy(
        read_table(spark, data_dir, "street_lights"), month_darkness
    )


def classify_light_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every light's lamp type, to estimate how many still need LED conversion."""
    return lamps.classify_type(read_table(spark, data_dir, "street_lights"))


def draw_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate nameplate wattage against measured draw per lamp type and apply the result to unmeasured lights."""
    return lamps.calibrate_draw(read_table(spark, data_dir, "street_lights"))


def disconnection_risk(
    spark: SparkSession, data_dir: str, year: int = LAST_FULL_YEAR
) -> DataFrame:
    """Return each rental light's disconnection risk for `year`, alongside the actual outcome."""
    return fleet.disconnection_risk(
        read_lighting(spark, data_dir, "billing_connections"),
        read_lighting(spark, data_dir, "billing_equipment"),
        year,
    )


def rental_fleet_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backtest the forecast per equipment class over the twelve months before `as_of`, alongside the actuals."""
    series = connected_lights_by_month(spark, data_dir, as_of)
    return fleet.forecast_fleet(series, date(as_of.year - 1, as_of.month, 1))

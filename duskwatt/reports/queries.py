"""Entry points that run each report against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duskwatt.defaults import AS_OF, LAST_FULL_YEAR, REPORT_MONTH
from duskwatt.plans.model import LightingModel
from duskwatt.reports import history, network, rentals, service, totals
from duskwatt.sources.tables import read_lighting, read_table


def feeder_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly street-light energy at feeder, substation and system level."""
    model = LightingModel.from_folder(spark, data_dir)
    return network.with_subtotals(
        network.feeder_totals(model.street_lights, model.darkness())
    )


def top_lights_per_substation(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each substation's highest-consumption street lights as replacement candidates."""
    model = LightingModel.from_folder(spark, data_dir)
    return network.top_lights(model.street_lights, model.darkness(), top_n)


def substation_nightly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return street-light demand and energy per substation and night, for daily loss balances."""
    model = LightingModel.from_folder(spark, data_dir)
    return network.nightly_load(model.street_lights, model.staged("darkness_daily"))


def unmetered_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and year-to-date unmetered energy, plus monthly totals without per-row rounding."""
    return totals.monthly_totals(
        totals.count_estimates(LightingModel.from_folder(spark, data_dir))
    )


def approx_kwh_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantiles of each population's monthly estimates, as validation thresholds for the importers."""
    return totals.kwh_quantiles(
        totals.count_estimates(LightingModel.from_folder(spark, data_dir))
    )


def rental_year_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active connection's twelve monthly estimates and annual total, for billing staff."""
    model = LightingModel.from_folder(spark, data_dir)
    return rentals.build_year_workbook(model.rentals, model.darkness())


def location_annual_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customer locations by annual rental energy to show how concentrated the load is."""
    model = LightingModel.from_folder(spark, data_dir)
    return rentals.rank_locations(model.rentals, model.darkness())


def rate_class_summary(
    spark: SparkSession, data_dir: str, month: int = REPORT_MONTH
) -> DataFrame:
    """Summarize a month's rental connections, lights and energy by billing rate and equipment class."""
    return rentals.rate_class_summary(
        LightingModel.from_folder(spark, data_dir).rental_monthly_kwh(month)
    )


def led_conversion_savings(
    spark: SparkSession, data_dir: str, month: int = REPORT_MONTH
) -> DataFrame:
    """Estimate annual energy savings per billing rate from converting the remaining rental lamps to LED."""
    model = LightingModel.from_folder(spark, data_dir)
    return rentals.estimate_led_savings(
        model.connection_info, model.staged("rate_wattage"), model.darkness(), month
    )


def prorated_rental_kwh(
    spark: SparkSession, data_dir: str, year: int = LAST_FULL_YEAR
) -> DataFrame:
    """Return a past year's rental energy prorated by nights in service, including connections that have ended."""
    return service.prorated_kwh(
        read_lighting(spark, data_dir, "billing_connections"),
        read_lighting(spark, data_dir, "rate_history"),
        read_table(spark, data_dir, "rate_wattage"),
        read_table(spark, data_dir, "darkness_daily"),
        year,
    )


def connected_lights_by_month(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, years: int = 10
) -> DataFrame:
    """Return the rental fleet size per equipment class at each month start, for the `years` before `as_of`."""
    return service.fleet_by_month(
        read_lighting(spark, data_dir, "billing_connections"),
        read_lighting(spark, data_dir, "billing_equipment"),
        first_month=date(as_of.year - years, as_of.month, 1),
        months=12 * years,
    )


def rate_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rental connection transitions between billing rates, such as LED conversions."""
    return history.rate_transitions(read_lighting(spark, data_dir, "rate_history"))


def approx_rate_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct locations and equipment that have ever been on each lighting rate."""
    return history.estimate_distinct_per_rate(
        read_lighting(spark, data_dir, "rate_history")
    )


def frequent_history_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catch-all equipment ids and bulk accounts, which fan one rate out to many connections."""
    return history.find_frequent_keys(read_lighting(spark, data_dir, "rate_history"))

"""Queries that run the estimation pipeline, or a single step, on a data directory to trace results to their inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duskwatt.defaults import REPORT_MONTH
from duskwatt.operators import conform, estimates, marts, quality, rates, staging
from duskwatt.operators.joins import union_all
from duskwatt.plans.extracts import BILLING_EXTRACTS
from duskwatt.plans.model import LightingModel
from duskwatt.rules import Rules
from duskwatt.sources.tables import folder_sources, read_table


def stage_street_lights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full inventory with each circuit code split into substation and feeder."""
    return LightingModel.from_folder(spark, data_dir).staged("street_lights")


def darkness_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return darkness hours per calendar month, used as the operating hours of every light."""
    return LightingModel.from_folder(spark, data_dir).darkness()


def connection_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active rental connections with their equipment class and current billing rate."""
    return LightingModel.from_folder(spark, data_dir).connection_info


def rental_monthly_kwh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate kWh per active rental connection and calendar month."""
    return LightingModel.from_folder(spark, data_dir).rental_monthly_kwh()


def street_monthly_kwh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate kWh per street light and calendar month from measured draw, falling back to nameplate wattage."""
    return LightingModel.from_folder(spark, data_dir).street_monthly_kwh()


def filter_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lighting connections in the billing source schema."""
    return conform.filter_prefix(read_table(spark, data_dir, "billing_connections"))


def conform_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all billing connections, including meters, to the raw layer schema."""
    return conform.conform_connections(
        read_table(spark, data_dir, "billing_connections")
    )


def conform_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all billing equipment, including meters, to the raw layer schema."""
    return conform.conform_equipment(read_table(spark, data_dir, "billing_equipment"))


def conform_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the full rate history, including meters, to the raw layer schema."""
    return conform.conform_rate_history(read_table(spark, data_dir, "rate_history"))


def filter_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active lighting connections to estimate, with their join keys."""
    return rates.filter_active(
        LightingModel.from_folder(spark, data_dir).staged("connections")
    )


def scope_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate rows for the current rate: history at locations where the equipment is active."""
    history = LightingModel.from_folder(spark, data_dir).staged("rate_history")
    return rates.scope_rate_history(
        history, rates.active_pairs(filter_active(spark, data_dir))
    )


def rank_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the scoped rate history per equipment key, latest first."""
    return rates.rank_rate_history(
        scope_rate_history(spark, data_dir).select(
            *rates.PAIR_KEY_COLUMNS, "connect_seq", "rate1"
        )
    )


def latest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history row that determines the current rate for each active equipment key."""
    return rates.latest_rate(scope_rate_history(spark, data_dir))


def join_current_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join active connections to their equipment's current rate."""
    active_df = filter_active(spark, data_dir)
    history = LightingModel.from_folder(spark, data_dir).staged("rate_history")
    return rates.join_current_rate(
        active_df, rates.current_rates(rates.own_rates(active_df, history))
    )


def join_equipment_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join active connections to their equipment class."""
    equipment = LightingModel.from_folder(spark, data_dir).staged("equipment")
    return rates.join_equipment_class(filter_active(spark, data_dir), equipment)


def lookup_wattage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active connections with their rate, equipment class and per-lamp wattage."""
    return LightingModel.from_folder(spark, data_dir).rentals


def filter_subtype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged inventory rows that are estimated as street lights."""
    return LightingModel.from_folder(spark, data_dir).street_lights


def split_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct circuit code in the inventory with its light count, substation and feeder."""
    circuit_counts = (
        read_table(spark, data_dir, "street_lights")
        .groupBy("circuit")
        .agg(F.count("*").alias("lights"))
    )
    return staging.split_circuit(circuit_counts)


def expand_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimation inputs per street light and month, with darkness in ticks of 0.0001 h."""
    model = LightingModel.from_folder(spark, data_dir)
    return estimates.expand_months(
        model.street_lights.select("object_id_1", "kwh_hr", "wattage"), model.darkness()
    )


def filter_report_month(
    spark: SparkSession, data_dir: str, month: int = REPORT_MONTH
) -> DataFrame:
    """Return street light estimates for the report month, before they are cast to strings for export."""
    return marts.filter_report_month(street_monthly_kwh(spark, data_dir), month)


def check_not_null(
    spark: SparkSession, data_dir: str, month: int = REPORT_MONTH
) -> DataFrame:
    """Return street lights with a null estimate, which trigger the `street_kwh` warning."""
    return quality.check_not_null(
        LightingModel.from_folder(spark, data_dir).street_monthly_kwh(month), "est_kwh"
    )


def check_unique(
    spark: SparkSession, data_dir: str, column: str = "tag_number"
) -> DataFrame:
    """Return duplicate values in an inventory column, by default the tag number."""
    return quality.check_unique(read_table(spark, data_dir, "street_lights"), column)


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate sequence numbers within each lighting connection's rate history."""
    history = LightingModel.from_folder(spark, data_dir).staged("rate_history")
    return quality.check_unique_combination(
        history, ["location_id", "equipment_id", "connect_seq"]
    )


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load constraints and count the violating rows in each billing table, including meters."""
    sources = folder_sources(spark, data_dir)
    unfiltered_rules = Rules(equipment_prefix=None)
    return union_all(
        quality.count_violations(
            extract.rows(sources, unfiltered_rules), extract.constraints
        ).select(F.lit(extract.table).alias("table_name"), "violating_rows")
        for extract in BILLING_EXTRACTS
    )

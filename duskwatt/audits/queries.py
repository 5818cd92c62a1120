"""Audit queries that run against a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duskwatt.audits import billing, inventory, rates, sampling
from duskwatt.defaults import AS_OF, REPORT_MONTH
from duskwatt.operators.joins import union_all
from duskwatt.plans.checks import find_duplicate_street_lights
from duskwatt.plans.model import LightingModel
from duskwatt.sources.tables import folder_sources, read_lighting, read_table

_EXPORTS = {"current": "street_lights", "prior": "street_lights_prior"}


def check_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find billing rows, including meters, with a null in a required column."""
    return billing.missing_ids(folder_sources(spark, data_dir))


def check_duplicate_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate equipment ids and flag those that would block the load."""
    return billing.duplicate_equipment(read_table(spark, data_dir, "billing_equipment"))


def check_duplicate_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (location, equipment) pairs and flag those that would block the mart."""
    return billing.duplicate_connections(
        read_table(spark, data_dir, "billing_connections")
    )


def check_street_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (light, month) combinations that would get duplicate estimates from the current or prior export."""
    return union_all(
        find_duplicate_street_lights(
            LightingModel.from_folder(spark, data_dir, table)
        ).select(F.lit(name).alias("export_name"), "*")
        for name, table in _EXPORTS.items()
    )


def rental_estimate_gaps(
    spark: SparkSession, data_dir: str, month: int = REPORT_MONTH
) -> DataFrame:
    """Find rental connections that have no estimate, with the reason for each."""
    return rates.estimate_gaps(LightingModel.from_folder(spark, data_dir), month)


def street_estimate_basis(
    spark: SparkSession, data_dir: str, month: int = REPORT_MONTH
) -> DataFrame:
    """Break down each substation's street light energy by estimate basis: measured, nameplate or none."""
    return inventory.estimate_basis(LightingModel.from_folder(spark, data_dir), month)


def ambiguous_current_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find equipment whose current rate is decided only by a tie-break."""
    return rates.ambiguous_rates(LightingModel.from_folder(spark, data_dir))


def borrowed_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connections whose rate comes from another location where the same equipment is active."""
    return rates.borrowed_rates(LightingModel.from_folder(spark, data_dir))


def billing_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan keys across lighting connections, equipment, rate history and the wattage lookup."""
    return billing.find_orphan_keys(
        read_lighting(spark, data_dir, "billing_connections"),
        read_lighting(spark, data_dir, "billing_equipment"),
        read_lighting(spark, data_dir, "rate_history"),
        read_table(spark, data_dir, "rate_wattage"),
    )


def status_date_conflicts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find lighting connections whose dates contradict their status. Estimates use the status, not the dates."""
    return billing.status_date_conflicts(
        read_lighting(spark, data_dir, "billing_connections"), as_of
    )


def overlapping_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping service periods for the same piece of lighting equipment."""
    return billing.find_overlapping_service_periods(
        read_lighting(spark, data_dir, "billing_connections")
    )


def inventory_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of every inventory column in the current and prior exports."""
    return inventory.column_profile(
        {name: read_table(spark, data_dir, table) for name, table in _EXPORTS.items()}
    )


def rental_inventory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile billed rental lights against the map inventory, by nominal wattage."""
    return inventory.rental_reconciliation(LightingModel.from_folder(spark, data_dir))


def wattage_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lights whose nameplate wattage is an outlier for their model."""
    return inventory.wattage_outliers(read_table(spark, data_dir, "street_lights"))


def shared_equipment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer locations by shared lighting equipment so that their rates can be reviewed together."""
    return billing.shared_equipment_groups(
        read_lighting(spark, data_dir, "billing_connections")
    )


def field_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 2% sample, stratified by subtype and lamp type, for crews to verify wattage."""
    return sampling.stratified_sample(read_table(spark, data_dir, "street_lights"))

"""Queries that run the change jobs on a data folder. Jobs that write tables use a scratch warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from duskwatt.changes import exports
from duskwatt.changes.connections import (
    ConnectionReplica,
    monthly_batches,
    build_version_history,
)
from duskwatt.changes.live_mart import LiveRentalMart, late_corrections
from duskwatt.defaults import NEXT_RUN_AT, REPORT_MONTH
from duskwatt.plans.model import LightingModel
from duskwatt.session import run_concurrently
from duskwatt.sources.tables import folder_sources, read_table
from duskwatt.sources.warehouse import ARCHIVE, Warehouse


def _read_exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "street_lights_prior"), read_table(
        spark, data_dir, "street_lights"
    )


def ingest_light_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows of the next inventory export after quarantining invalid lines."""
    return exports.ingest_export(
        Warehouse.scratch(spark), read_table(spark, data_dir, "light_export_lines")
    ).read()


def upsert_light_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored inventory after upserting the next export by light id. No lights are deleted."""
    warehouse = Warehouse.scratch(spark)
    _, export_table = run_concurrently(
        spark,
        lambda: exports.initialize_inventory(
            warehouse, read_table(spark, data_dir, "street_lights")
        ),
        lambda: exports.ingest_export(
            warehouse, read_table(spark, data_dir, "light_export_lines")
        ),
    )
    return exports.upsert_inventory(warehouse, export_table.read()).read()


def inventory_export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lights added, removed or changed between the prior and current exports."""
    return exports.export_diff(*_read_exports(spark, data_dir))


def account_number_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return street lights whose account number changed between exports, which breaks their history in the importer."""
    return exports.account_drift(*_read_exports(spark, data_dir))


def feeder_kwh_bridge(
    spark: SparkSession, data_dir: str, month: int = REPORT_MONTH
) -> DataFrame:
    """Break down the change in each circuit's monthly kWh between the prior and current exports."""
    darkness_df = LightingModel.from_folder(spark, data_dir).darkness(month)
    return exports.kwh_bridge(*_read_exports(spark, data_dir), darkness_df)


def merge_connection_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a replica of the billing connections after applying the change log in monthly batches."""
    replica = ConnectionReplica(Warehouse.scratch(spark))
    replica.start(read_table(spark, data_dir, "billing_connections"))
    for batch_id, batch_df in monthly_batches(
        read_table(spark, data_dir, "connection_changes")
    ):
        replica.apply(batch_id, batch_df)
    return replica.read()


def connection_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the change log as an SCD Type 2 history of each connection, for point-in-time lookups."""
    table = Warehouse.scratch(spark).table(ARCHIVE, "connection_versions")
    table.recreate(
        build_version_history(read_table(spark, data_dir, "connection_changes"))
    )
    return table.read()


def incremental_rental_mart(
    spark: SparkSession, data_dir: str, month: int = REPORT_MONTH
) -> DataFrame:
    """Return the stored rental mart after applying the change log in monthly batches."""
    mart = LiveRentalMart(
        Warehouse.scratch(spark), folder_sources(spark, data_dir), month
    )
    mart.start()
    for batch_id, batch_df in monthly_batches(
        read_table(spark, data_dir, "connection_changes")
    ):
        mart.apply(batch_id, batch_df)
    return mart.read()


def late_change_corrections(
    spark: SparkSession, data_dir: str, run_at: datetime = NEXT_RUN_AT
) -> DataFrame:
    """Return corrections to the rental importer rows for changes made before a monthly run but posted after it."""
    return late_corrections(
        folder_sources(spark, data_dir),
        read_table(spark, data_dir, "connection_changes"),
        run_at,
    )

"""Queries that run the monthly pipeline, or individual steps, on a data directory.

Each query runs the real job against an empty scratch warehouse and reports what was written, so a month's
inputs or a recovery scenario can be tested without affecting production.
"""

from contextlib import suppress
from dataclasses import astuple, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from duskwatt.defaults import REPORT_MONTH, RUN_AT
from duskwatt.operators.joins import union_all
from duskwatt.operators.marts import POPULATIONS, RENTAL, STREET, mart_totals
from duskwatt.operators.staging import SELECT_LISTS
from duskwatt.plans import extracts
from duskwatt.plans.delivery import (
    MartArchive,
    export_importer_file,
    mart_schema,
    read_importer_file,
)
from duskwatt.plans.extracts import BILLING_EXTRACTS, Extract, build_raw_rows
from duskwatt.plans.layers import VIEWS, publish_layers, publish_staging
from duskwatt.plans.model import LightingModel
from duskwatt.plans.refresh import (
    build,
    held_month,
    mart_name,
    mart_table,
    outcome_of,
    publish_mart,
    refresh,
    verify,
)
from duskwatt.rules import DEFAULT_RULES
from duskwatt.session import run_concurrently
from duskwatt.sources.scratch import scratch_path
from duskwatt.sources.tables import folder_sources, create_local_dataframe
from duskwatt.sources.warehouse import RAW, STAGING, Warehouse

PUBLISHED = "published"


def _labels(**values) -> list:
    return [F.lit(value).alias(name) for name, value in values.items()]


def _stored_totals(warehouse: Warehouse, population: str) -> DataFrame:
    """Compute `mart_totals` for a stored mart, treating a mart that was never published as empty."""
    table = mart_table(warehouse, population)
    mart_df = (
        table.read()
        if table.exists
        else create_local_dataframe(warehouse.spark, [], mart_schema(population))
    )
    return mart_df.agg(*mart_totals(population))


def _previous_month(month: int) -> int:
    return month - 1 or 12


class _SimulatedFailure(Exception):
    """Raised to deliberately abort a run."""


def refresh_after_stop(
    spark: SparkSession, data_dir: str, month: int = REPORT_MONTH
) -> DataFrame:
    """Simulate recovery: run the previous month, abort this month's run twice, complete it and return table totals."""
    warehouse = Warehouse.scratch(spark)
    run_refresh = partial(
        outcome_of, refresh, warehouse, folder_sources(spark, data_dir)
    )

    def fail_after(target_table: str, completed_table: str) -> None:
        if completed_table == target_table:
            raise _SimulatedFailure(completed_table)

    run_refresh(_previous_month(month))
    for target_table in (extracts.CONNECTIONS.table, mart_name(RENTAL)):
        with suppress(_SimulatedFailure):
            run_refresh(month, progress=partial(fail_after, target_table))
    run_refresh(month)

    raw_count_dfs = [
        warehouse.read(RAW, extract.table).agg(
            *_labels(table_name=extract.table), F.count("*").alias("row_count")
        )
        for extract in BILLING_EXTRACTS
    ]
    mart_total_dfs = [
        _stored_totals(warehouse, population).select(
            *_labels(table_name=mart_name(population)), "row_count", "total_kwh"
        )
        for population in POPULATIONS
    ]
    return union_all(raw_count_dfs + mart_total_dfs)


def add_raw_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate schema evolution: add `connected_at` to the loaded raw connections, resync and report staging impact."""
    warehouse = Warehouse.scratch(spark)
    sources = folder_sources(spark, data_dir)
    extract = extracts.CONNECTIONS
    new_column = "connected_at"
    table = warehouse.table(RAW, extract.table)

    def collect_metrics(phase: str) -> tuple:
        raw_df = table.read()
        staged_df = warehouse.read(STAGING, extract.table)
        non_null_count = (
            raw_df.filter(F.col(new_column).isNotNull()).count()
            if new_column in raw_df.columns
            else 0
        )
        return (
            phase,
            len(raw_df.columns),
            len(staged_df.columns),
            staged_df.count(),
            non_null_count,
        )

    extract_df = extract.rows(sources)
    table.ensure(extract_df.schema).replace_rows(extract_df)
    publish_staging(warehouse, extract.table)
    metrics = [collect_metrics("loaded")]

    table.add_column(new_column, TimestampNTZType())
    metrics.append(collect_metrics("altered"))

    table.ensure(extract_df.schema).replace_rows(
        extract.with_column(new_column, "connection_date").rows(sources)
    )
    metrics.append(collect_metrics("resynced"))
    return create_local_dataframe(
        spark,
        metrics,
        "phase string, raw_columns int, staged_columns int, staged_rows long, filled_rows long",
    )


def rental_mart(
    spark: SparkSession, data_dir: str, month: int = REPORT_MONTH
) -> DataFrame:
    """Publish one month of rental estimates in the importer's eight-column schema and read them back."""
    return publish_mart(
        Warehouse.scratch(spark),
        LightingModel.from_folder(spark, data_dir),
        RENTAL,
        month,
    ).read()


def street_mart(
    spark: SparkSession, data_dir: str, month: int = REPORT_MONTH
) -> DataFrame:
    """Publish one month of street-light estimates in the importer's ten-column schema and read them back."""
    return publish_mart(
        Warehouse.scratch(spark),
        LightingModel.from_folder(spark, data_dir),
        STREET,
        month,
    ).read()


def quality_report(
    spark: SparkSession, data_dir: str, month: int = REPORT_MONTH
) -> DataFrame:
    """Return the severity, failure count and status of all nine checks, without raising if any fail."""
    outcome = outcome_of(verify, LightingModel.from_folder(spark, data_dir), month)
    return create_local_dataframe(
        spark,
        [
            (result.check.name, result.check.severity, result.failures, result.status)
            for result in outcome.checks
        ],
        "check_name string, severity string, failures long, status string",
    )


def _export_and_read_back(
    spark: SparkSession, data_dir: str, population: str, month: int
) -> DataFrame:
    mart_df = LightingModel.from_folder(spark, data_dir).mart(population, month)
    path = export_importer_file(
        mart_df, scratch_path(spark, "export"), population, month
    )
    return read_importer_file(spark, path, population)


def export_rental_file(
    spark: SparkSession, data_dir: str, month: int = REPORT_MONTH
) -> DataFrame:
    """Write the rental importer's CSV export for a month and read it back."""
    return _export_and_read_back(spark, data_dir, RENTAL, month)


def export_street_file(
    spark: SparkSession, data_dir: str, month: int = REPORT_MONTH
) -> DataFrame:
    """Write the street-light importer's CSV export for a month and read it back."""
    return _export_and_read_back(spark, data_dir, STREET, month)


def publish_layer_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw layer without validation, publish the ten views and query each for its row and column counts."""
    warehouse = Warehouse.scratch(spark)
    sources = folder_sources(spark, data_dir)

    def load_raw_table(name: str) -> None:
        warehouse.table(RAW, name).recreate(build_raw_rows(sources, name))

    def get_view_stats(layer: str, name: str) -> DataFrame:
        view_df = warehouse.read(layer, name)
        labels = _labels(layer=layer, view_name=name, column_count=len(view_df.columns))
        return view_df.agg(*labels, F.count("*").alias("row_count"))

    run_concurrently(spark, *(partial(load_raw_table, name) for name in SELECT_LISTS))
    publish_layers(warehouse)
    return union_all(get_view_stats(layer, name) for layer, name in VIEWS)


def backfill_monthly_marts(
    spark: SparkSession, data_dir: str, month: int = REPORT_MONTH
) -> DataFrame:
    """Backfill the archives, restate one street-light month and return totals per population and month.

    The backfill uses the prior inventory and the restatement uses the current one. The restatement runs twice
    to simulate a retry and must be idempotent.
    """
    warehouse = Warehouse.scratch(spark)
    prior_model = LightingModel.from_folder(spark, data_dir, "street_lights_prior")
    current_model = LightingModel.from_folder(spark, data_dir)
    rental_archive, street_archive = (
        MartArchive(warehouse, population) for population in POPULATIONS
    )

    def backfill_and_restate() -> None:
        street_archive.backfill(prior_model)
        street_archive.restate(current_model, month)
        street_archive.restate(current_model, month)

    run_concurrently(
        spark, partial(rental_archive.backfill, prior_model), backfill_and_restate
    )
    return union_all(
        archive.read()
        .groupBy(*_labels(population=archive.population), "month_num")
        .agg(*mart_totals(archive.population))
        for archive in (rental_archive, street_archive)
    )

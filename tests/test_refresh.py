"""Tests for the monthly refresh: input validation, data quality checks and recovery from interrupted runs."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from duskwatt.operators.marts import POPULATIONS, RENTAL, STREET
from duskwatt.plans.checks import run_checks
from duskwatt.plans.delivery import MartArchive
from duskwatt.plans.layers import VIEWS
from duskwatt.plans.model import LightingModel
from duskwatt.plans.refresh import (
    RunFailedError,
    build,
    held_month,
    mart_table,
    refresh,
    verify,
)
from duskwatt.rules import Rules
from duskwatt.sources.tables import folder_sources
from duskwatt.sources.warehouse import RAW
from tests.compare import row_counts
from tests.town import connection, light, make_town_tables

WARNINGS = {"rental_kwh": 4, "street_kwh": 2}

# One of the test town's 13 connections is a meter, which is never loaded.
LIGHT_CONNECTIONS, HISTORY_ROWS = 12, 14


@pytest.fixture
def sources_of(spark, folder_of):
    return lambda **extra_rows: folder_sources(
        spark, folder_of(**make_town_tables(**extra_rows))
    )


def marts(warehouse):
    return {
        population: row_counts(mart_table(warehouse, population).read())
        for population in POPULATIONS
    }


def test_refresh_publishes_despite_warnings_and_is_idempotent_within_month(
    warehouse, sources_of
):
    outcome = refresh(warehouse, sources_of(), run_at=datetime(2025, 3, 1))
    assert (outcome.month, list(outcome.published)) == (3, [RENTAL, STREET])
    assert {
        result.check.name: result.failures
        for result in outcome.checks
        if result.failures
    } == WARNINGS
    assert not any(
        warehouse.spark.sql(f"FROM {warehouse.sql_name(*view)}").isEmpty()
        for view in VIEWS
    )

    initial_marts = marts(warehouse)
    refresh(warehouse, sources_of(), run_at=datetime(2025, 3, 31, 23))
    assert marts(warehouse) == initial_marts


def test_month_missing_from_darkness_profile_publishes_empty_mart_with_warning(
    warehouse, sources_of, caplog
):
    build(warehouse, LightingModel.from_sources(sources_of()), 4, [STREET])
    assert mart_table(warehouse, STREET).read().isEmpty()
    assert "No street light has a row for month 4" in caplog.text


def test_invalid_month_is_rejected_before_reading_sources(warehouse):
    with pytest.raises(ValueError, match="from 1 to 12"):
        refresh(warehouse, sources=None, month=13)


@pytest.mark.parametrize(
    ("fault", "failures"),
    [
        (
            {"billing_connections": [connection(None, "zz90", "Pending")]},
            {"connections_location": 1},
        ),
        (
            {"billing_equipment": [("ZZ01 ", "YARD")]},
            {"equipment_unique": 1, "rental_grain": 2},
        ),
        ({"rate_wattage": [("r250", "S", "Halide", 260, 250)]}, {"rental_grain": 2}),
        ({"street_lights": [light(1), light(None), light(None)]}, {"street_grain": 4}),
    ],
)
def test_invalid_data_fails_expected_checks_with_full_report(
    sources_of, fault, failures
):
    with pytest.raises(RunFailedError) as exc_info:
        verify(LightingModel.from_sources(sources_of(**fault)), 3)
    results = exc_info.value.outcome.checks
    assert len(results) == 9
    assert {
        result.check.name: result.failures for result in results if result.failures
    } == failures | WARNINGS


def test_id_shared_with_out_of_scope_light_passes_checks(sources_of):
    assert not verify(
        LightingModel.from_sources(sources_of(street_lights=[light(7)])), 3, [STREET]
    ).problems


def test_null_equipment_ids_are_detected_in_each_table(sources_of):
    sources = sources_of(
        billing_connections=[connection("L90", None, "Pending")],
        billing_equipment=[(None, "YARD"), (None, "YARD")],
        rate_history=[("L90", None, 1, "R150")],
    )
    results = run_checks(
        LightingModel.from_sources(sources, Rules(equipment_prefix=None)), 3, [RENTAL]
    )
    failure_counts = {
        result.check.name: result.failures
        for result in results
        if result.status == "fail"
    }
    assert failure_counts == {
        "connections_equipment": 1,
        "equipment_id": 2,
        "history_equipment": 1,
    }


def test_failed_check_blocks_only_affected_mart(warehouse, sources_of):
    build(warehouse, LightingModel.from_sources(sources_of()), 2)
    february_marts = marts(warehouse)
    with pytest.raises(RunFailedError, match="street_grain"):
        build(
            warehouse,
            LightingModel.from_sources(sources_of(street_lights=[light(1)])),
            3,
        )
    assert marts(warehouse)[STREET] == february_marts[STREET]
    assert marts(warehouse)[RENTAL] != february_marts[RENTAL]
    assert [
        held_month(mart_table(warehouse, population)) for population in POPULATIONS
    ] == [3, 2]


def test_interrupted_refresh_is_atomic_per_table_and_completes_on_rerun(
    warehouse, sources_of
):
    refresh(warehouse, sources_of(), 2)
    february_marts = marts(warehouse)
    sources = sources_of(
        billing_connections=[connection("L90", "zz90")],
        rate_history=[("L90", "zz90", 1, "R150")],
    )
    march_marts = {
        population: row_counts(LightingModel.from_sources(sources).mart(population, 3))
        for population in POPULATIONS
    }

    def run_until(last_table):
        def interrupt(table):
            if table == last_table:
                raise InterruptedError

        with pytest.raises(InterruptedError):
            refresh(warehouse, sources, 3, progress=interrupt)

    run_until("connections")
    raw_counts = [
        warehouse.read(RAW, name).count() for name in ("connections", "rate_history")
    ]
    assert raw_counts == [LIGHT_CONNECTIONS + 1, HISTORY_ROWS]
    assert marts(warehouse) == february_marts
    run_until("rental_mart")
    assert marts(warehouse) == {
        RENTAL: march_marts[RENTAL],
        STREET: february_marts[STREET],
    }
    refresh(warehouse, sources, 3)
    assert marts(warehouse) == march_marts


def test_restating_month_does_not_rewrite_other_partitions(warehouse, sources_of):
    archive = MartArchive(warehouse, STREET)
    archive.backfill(LightingModel.from_sources(sources_of()))
    february_files = archive.read_month(2).inputFiles()
    corrected_model = LightingModel.from_sources(sources_of(street_lights=[light(99)]))
    for _ in range(3):
        archive.restate(corrected_model, 3)
    assert row_counts(archive.read_month(3)) == row_counts(
        corrected_model.mart(STREET, 3)
    )
    assert archive.read_month(2).inputFiles() == february_files
    assert archive.read_month(2).count() == 8


def capture_physical_plans(spark, action) -> list[str]:
    def get_executions() -> dict:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        recent_runs = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(50)
        )
        return {
            run.executionId(): run
            for run in map(recent_runs.apply, range(recent_runs.size()))
        }

    previous_runs = get_executions()
    action()
    return [
        run.physicalPlanDescription()
        for run_id, run in get_executions().items()
        if run_id not in previous_runs
    ]


@pytest.mark.parametrize("population", POPULATIONS)
def test_backfill_writes_without_sorting_and_joins_billing_once(
    warehouse, sources_of, configure, population
):
    configure({"spark.sql.maxConcurrentOutputFileWriters": "0"})
    archive = MartArchive(warehouse, population)
    model = LightingModel.from_sources(sources_of())
    plans = capture_physical_plans(warehouse.spark, lambda: archive.backfill(model))
    write_plans = [plan for plan in plans if archive.table.folder.path in plan]
    assert write_plans and not any("Sort" in plan for plan in write_plans)
    assert sum("rate_history" in plan for plan in plans) == (population == RENTAL)
    assert archive.table.parts() == [2, 3]
    for month in (2, 3):
        assert row_counts(archive.read_month(month)) == row_counts(
            model.mart(population, month)
        )


def test_archive_is_unchanged_when_any_partition_write_fails(warehouse, sources_of):
    archive = MartArchive(warehouse, STREET)
    archive.backfill(LightingModel.from_sources(sources_of()))
    archive_df = archive.read()
    before = row_counts(archive_df)
    failing_df = archive_df.withColumn(
        "kWh", F.raise_error("no estimate").cast("string")
    )
    with pytest.raises(Exception, match="no estimate"):
        archive.table.replace_all({2: archive_df.limit(1), 3: failing_df})
    assert row_counts(archive.read()) == before

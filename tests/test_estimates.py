"""Tests of the energy estimates against hand-calculated values."""

from collections import Counter

import pytest
from pyspark.errors import ArithmeticException

from duskwatt.operators.marts import RENTAL, STREET
from duskwatt.plans.model import LightingModel
from duskwatt.rules import Rules
from duskwatt.sources.tables import folder_sources
from tests.compare import row_counts
from tests.town import (
    ESTIMATED_CONNECTIONS,
    ESTIMATED_LIGHTS,
    connection,
    make_town_tables,
)


@pytest.fixture
def model_of(spark, folder_of):
    def build_model(rules=None, **extra_rows):
        return LightingModel.from_sources(
            folder_sources(spark, folder_of(**make_town_tables(**extra_rows))),
            rules or Rules(),
        )

    return build_model


def test_rental_estimates(model_of):
    result_df = (
        model_of()
        .rental_monthly_kwh(3)
        .select("location_id", "equipment_id", "rate1", "est_kwh")
    )
    assert row_counts(result_df) == Counter(
        (*row[:2], *row[4:]) for row in ESTIMATED_CONNECTIONS.values()
    )


def test_rental_mart_reports_per_lamp_wattage_and_total_energy(model_of):
    assert model_of().mart(RENTAL, 3).filter("LocationID = 'L1'").first().asDict() == {
        "LocationID": "L1",
        "ConnectionDate": "2020-01-15",
        "DisConnectionDate": "1900-01-01",
        "EquipmentID": "zz01",
        "Rate1": "R250",
        "EquipClass": "FLOOD",
        "Wattage": "250",
        "KWH": "186",
    }


def test_street_estimates_in_mart_layout(model_of):
    assert row_counts(model_of().mart(STREET, 3)) == Counter(
        (
            account,
            None,
            None,
            "2019-07-04",
            None,
            substation,
            feeder,
            None,
            kwh,
            None if watts is None else str(watts),
        )
        for *_, watts, _, account, substation, feeder, kwh in ESTIMATED_LIGHTS
    )


def test_only_months_in_darkness_profile_are_estimated(model_of):
    model = model_of()
    assert row_counts(model.street_monthly_kwh().select("month_num")) == dict.fromkeys(
        [(2,), (3,)], len(ESTIMATED_LIGHTS)
    )
    assert model.mart(STREET, 4).isEmpty()


def test_custom_rules_override_defaults(model_of):
    model = model_of(
        Rules(
            equipment_prefix="mt", street_subtypes=("Rental Light",), max_draw_kw=0.05
        )
    )
    assert model.rental_monthly_kwh(3).select("equipment_id").collect() == [("mt10",)]
    assert model.street_monthly_kwh(3).select("object_id_1", "est_kwh").collect() == [
        (7, 37)
    ]


def test_matching_is_case_sensitive_when_ignore_case_is_false(model_of):
    model = model_of(
        Rules(ignore_case=False),
        billing_connections=[connection("L20", "zz20", "Active ")],
        rate_history=[("L20 ", "zz20", 1, "r150"), ("l20", "zz20", 2, "R150")],
    )
    rentals_by_location = {
        row.location_id: (row.rate1, row.wattage) for row in model.rentals.collect()
    }
    assert "L8" not in rentals_by_location
    assert rentals_by_location["L20"] == ("r150", None)


def test_estimate_overflow_fails_job(model_of):
    model = model_of(
        billing_connections=[connection("L20", "zz08", lights=2_000_000_000)]
    )
    with pytest.raises(ArithmeticException):
        model.rental_monthly_kwh(3).collect()


def test_results_do_not_depend_on_row_order_or_partitioning(spark, odd_dir):
    sources = folder_sources(spark, odd_dir)
    baseline_model = LightingModel.from_sources(sources)
    repartitioned_model = LightingModel.from_sources(
        lambda name: sources(name).repartition(7)
    )
    assert row_counts(repartitioned_model.mart(RENTAL, 3)) == row_counts(
        baseline_model.mart(RENTAL, 3)
    )

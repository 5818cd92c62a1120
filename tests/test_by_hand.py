"""Check audit, report, comparison and spatial queries against hand-computed results on a small synthetic dataset.

February has 100 hours of darkness and March has 200, so a 100 W lamp uses 10 and 20 kWh respectively.
"""

from datetime import date, datetime
from decimal import Decimal
from math import degrees

import pytest

from duskwatt.catalog import named_queries
from tests.odd_tables import write_tables
from tests.town import light

UNSET = date(1900, 1, 1)
LONG_AGO = date(2020, 1, 1)
LAST_MARCH = date(2024, 3, 2)
TODAY = date(2025, 3, 1)
TOMORROW = date(2025, 3, 2)
NINE, TEN, ELEVEN = (datetime(2025, 3, 5, hour) for hour in (9, 10, 11))


def connection_interval(
    location, equipment, start=LONG_AGO, end=UNSET, status="Active", lights="1"
):
    timestamps = (datetime(day.year, day.month, day.day) for day in (start, end))
    return location, equipment, *timestamps, status, lights and Decimal(lights)


def placed(north_offset_m, pole, *fields, **overrides):
    position = {
        "latitude": 1.0005 + degrees(north_offset_m / 6_371_000),
        "longitude": 1.0005,
    }
    return light(*fields) | position | {"pole": pole} | overrides


SODIUM = {"manufacturer": "Acme", "model": "M", "light_type": "HPS"}
MEASURED_LIGHT = placed(0, "P1", 1, "T1", "Streetlight", 0.11, 100, "21A", **SODIUM)
MISKEYED_LIGHT = placed(2, "p1 ", 2, "T2", "Streetlight", 100.0, 100, "21a ", **SODIUM)
TENFOLD_WATTAGE_LIGHT = placed(
    42, "P3", 3, "T3", "Decorative Streetlight", None, 1000, None, **SODIUM
)
UNKNOWN = placed(82, "P4", 4, "T4", "Streetlight", -1.0, 0, "21")
RENTAL_LIGHT = placed(1200, "", 5, "T5", "Rental Light", None, 100, None)
DUPLICATE_LIGHT = placed(1200, None, 6, "T6", "Streetlight", 0.0, 50, "35B")

INPUT_TABLES = {
    "darkness_daily": [(2, 1, 50), (2, 2, 50), (3, 1, 80), (3, 2, 70), (3, 3, 50)],
    "rate_wattage": [
        ("H100", "S", "HPS", 100, 100),
        ("H250", "S", "HPS", 250, 250),
        ("L45", "S", "LED", 45, 100),
        ("IDLE", "S", "LED", 60, 100),
    ],
    "billing_connections": [
        connection_interval("A", "zz1", lights="2"),
        connection_interval("B", "zz2"),
        connection_interval("C", "ZZ2", LAST_MARCH, status="active "),
        connection_interval("A", "zz3", end=TODAY),
        *[connection_interval("D", "zz4", TOMORROW, lights=None)] * 2,
        connection_interval("E", "zz5", UNSET, status="Disconnected", lights="1.9"),
        *[connection_interval(None, "mt1")] * 2,
    ],
    "billing_equipment": [
        ("zz1", "Flood"),
        ("zz2", "Post"),
        ("zz8", "Post"),
        ("mt1", "Meter"),
        ("MT1 ", "meter"),
        (None, "Post"),
    ],
    "rate_history": [
        ("A", "zz1", 1, "H250"),
        ("A", "zz1", 3, "H100"),
        ("B", "zz2", 1, "H100"),
        ("C", "zz2", 2, "L45"),
        ("C", "zz2", 2, "H250"),
        ("D", "zz4", 1, "L45"),
        ("E", "zz5", 1, "h250 "),
        ("E", "zz5", 2, "NOPE"),
        ("F", "zz9", None, "H100"),
    ],
    "connection_changes": [
        *[(1, "insert", NINE, ELEVEN, *connection_interval("A", "zz1"))] * 2,
        (2, "update", TEN, TEN, *connection_interval("A", "zz1", lights="2")),
        (3, "update", TEN, TEN, *connection_interval("a ", "ZZ1", lights="3")),
        (4, "delete", ELEVEN, ELEVEN, *connection_interval("A", "zz1")),
        (5, "insert", NINE, NINE, *connection_interval(None, "zz1")),
        (6, "insert", NINE, NINE, *connection_interval("B", "mt1")),
    ],
    "street_lights": [
        MEASURED_LIGHT,
        MISKEYED_LIGHT,
        TENFOLD_WATTAGE_LIGHT,
        UNKNOWN,
        RENTAL_LIGHT,
        DUPLICATE_LIGHT,
        DUPLICATE_LIGHT,
    ],
    "street_lights_prior": [
        MEASURED_LIGHT,
        MISKEYED_LIGHT | {"wattage": 150, "comments": ""},
        TENFOLD_WATTAGE_LIGHT | {"object_id_1": 30},
        UNKNOWN | {"tag_number": "OLD"},
        DUPLICATE_LIGHT,
        *[light(None, circuit="35B")] * 2,
    ],
}

NULL_MONTHS = (None,) * 9

EXPECTED = {
    "check_missing_ids": [
        *[("billing_connections", "location_id", None, "mt1", None, False)] * 2,
        ("billing_equipment", "equipment_id", None, None, None, False),
        ("rate_history", "connect_seq", "F", "zz9", None, True),
    ],
    "check_duplicate_equipment": [("mt1", 2, 1, False)],
    "check_duplicate_connections": [
        ("d", "zz4", 2, 2, True),
        (None, "mt1", 2, 2, False),
    ],
    "check_street_grain": [
        ("current", 6, 2, 2),
        ("current", 6, 3, 2),
        ("prior", None, 2, 2),
        ("prior", None, 3, 2),
    ],
    "rental_estimate_gaps": [
        ("A", "zz3", None, "no_history"),
        *[("D", "zz4", "L45", "no_count")] * 2,
    ],
    "street_estimate_basis": [
        ("21", "valid", "measured", 1, 22),
        ("21", "miskeyed", "nameplate", 1, 20),
        ("21", "invalid", "none", 1, 0),
        ("35", "unmeasured", "nameplate", 2, 20),
        (None, "unmeasured", "nameplate", 1, 200),
    ],
    "ambiguous_current_rates": [("zz2", 2, 2, 2, 45, 250)],
    "borrowed_rates": [("b", "zz2", "h100", "h250", "c")],
    "billing_orphans": [
        ("connection_without_history", "a", "zz3", None, 1),
        ("history_without_connection", "f", "zz9", None, 1),
        ("connection_without_equipment", None, "zz3", None, 1),
        ("connection_without_equipment", None, "zz4", None, 2),
        ("connection_without_equipment", None, "zz5", None, 1),
        ("equipment_without_connection", None, "zz8", None, 1),
        ("unknown_rate", None, None, "nope", 1),
        ("unused_rate", None, None, "idle", 1),
    ],
    "status_date_conflicts": [
        ("A", "zz3", "Active", LONG_AGO, TODAY, "active_but_ended"),
        *[("D", "zz4", "Active", TOMORROW, UNSET, "active_but_future")] * 2,
        ("E", "zz5", "Disconnected", UNSET, UNSET, "disconnected_without_date"),
    ],
    "overlapping_connections": [
        ("b", "zz2", LONG_AGO, None, 1),
        ("c", "zz2", LAST_MARCH, None, 1),
    ],
    "inventory_column_profile": [
        ("current", "pole", 7, 2, 1, 5, 3),
        ("current", "wattage", 7, 0, 0, 4, None),
        ("current", "street", 7, 7, 0, 0, None),
    ],
    "rental_inventory_reconciliation": [
        (100, 2, 1, 1),
        (250, 2, 0, 2),
        (None, 1, 0, 1),
    ],
    "wattage_outliers": [(3, "acme", "m", 1000, 100, 3)],
    "shared_equipment_groups": [
        ("a", "a", 1, 2),
        ("b", "b", 2, 1),
        ("c", "b", 2, 1),
        ("d", "d", 1, 1),
        ("e", "e", 1, 1),
    ],
    "feeder_monthly_load": [
        ("feeder", "21", "a", 3, 2, 0, 42),
        ("feeder", "21", None, 3, 1, 1, 0),
        ("feeder", "35", "b", 3, 2, 0, 20),
        ("feeder", None, None, 3, 1, 0, 200),
        ("substation", "21", None, 3, 3, 1, 42),
        ("substation", "35", None, 3, 2, 0, 20),
        ("substation", None, None, 3, 1, 0, 200),
        ("system", None, None, 3, 6, 1, 262),
    ],
    "top_lights_per_substation": [("21", 1, 1, 33), ("21", 2, 2, 30), ("35", 1, 6, 30)],
    "substation_nightly_load": [
        ("21", 3, 1, 0.21, 16.8),
        ("35", 3, 1, 0.1, 8.0),
        (None, 3, 1, 1.0, 80.0),
    ],
    "unmetered_monthly_totals": [
        ("rental", 2, 6, 3, 70, 70.0, 70),
        ("rental", 3, 6, 3, 140, 140.0, 210),
        ("street", 2, 6, 1, 131, 131.0, 131),
        ("street", 3, 6, 1, 262, 262.0, 393),
        ("all", 2, 12, 4, 201, 201.0, 201),
        ("all", 3, 12, 4, 402, 402.0, 603),
    ],
    "approx_kwh_quantiles": [
        ("rental", 3, 3, 40, 50, 50, 50, 50),
        ("street", 3, 5, 10, 20, 200, 200, 200),
    ],
    "rental_year_workbook": [
        ("A", "zz1", "H100", 2, 100, None, 20, 40, *NULL_MONTHS, 60),
        ("B", "zz2", "H250", 1, 250, None, 25, 50, *NULL_MONTHS, 75),
        ("C", "ZZ2", "H250", 1, 250, None, 25, 50, *NULL_MONTHS, 75),
        ("A", "zz3", None, 1, None, None, None, None, *NULL_MONTHS, None),
        *[("D", "zz4", "L45", None, 45, None, None, None, *NULL_MONTHS, None)] * 2,
    ],
    "location_annual_ranking": [
        ("b", 75, 1, 150 / 210),
        ("c", 75, 1, 150 / 210),
        ("a", 60, 3, 1.0),
        ("d", 0, 4, 1.0),
    ],
    "rate_class_summary": [
        ("rate_class", "h100", "flood", 1, 1, 2, 40),
        ("rate_class", "h250", "post", 2, 2, 2, 100),
        ("rate_class", "l45", None, 2, 1, 0, 0),
        ("rate_class", None, None, 1, 1, 1, 0),
        ("rate", "h100", None, 1, 1, 2, 40),
        ("rate", "h250", None, 2, 2, 2, 100),
        ("rate", "l45", None, 2, 1, 0, 0),
        ("rate", None, None, 1, 1, 1, 0),
        ("class", None, "flood", 1, 1, 2, 40),
        ("class", None, "post", 2, 2, 2, 100),
        ("class", None, None, 3, 2, 1, 0),
        ("total", None, None, 6, 4, 5, 140),
    ],
    "led_conversion_savings": [("h100", 2, 60, 27, 33)],
    "prorated_rental_kwh": [
        ("a", "zz1", 3, 3, 100, 40),
        ("b", "zz2", 3, 3, 100, 20),
        ("c", "zz2", 3, 2, 250, 30),
        ("a", "zz3", 3, 3, None, None),
        ("e", "zz5", 3, 3, None, None),
    ],
    "connected_lights_by_month": [
        ("flood", date(2019, 12, 1), 0, 0),
        ("flood", LONG_AGO, 1, 2),
        ("post", date(2019, 12, 1), 0, 0),
        ("post", LONG_AGO, 1, 1),
        (None, date(2019, 12, 1), 1, 1),
        (None, LONG_AGO, 2, 2),
    ],
    "rate_transitions": [("h250", "h100", 1, 1, 0.5), ("h250", "nope", 1, 1, 0.5)],
    "colocated_lights": [(1, 2, 2.0, True)],
    "nearest_circuit_fill": [
        (3, 2, "21a", 40.0),
        (4, 2, "21a", 80.0),
        (5, None, None, None),
    ],
    "lighting_runs": [
        (1, 1, 4, 1),
        (2, 1, 4, 1),
        (3, 1, 4, 1),
        (4, 1, 4, 1),
        (5, 5, 1, 0),
    ],
    "circuit_spread": [(3, 1, 1, "21a"), (4, 2, 1, "21a"), (5, None, None, None)],
    "lighting_load_grid": [(100, 100, 4, 242, 262), (101, 100, 2, 20, 262)],
    "inventory_export_diff": [
        (2, "changed", "wattage,comments"),
        (3, "added", None),
        (30, "removed", None),
        (4, "changed", "tag_number"),
        (5, "added", None),
    ],
    "account_number_drift": [
        ("p3", "T3-30", "T3-3", "renumbered"),
        ("p4", "OLD-4", "T4-4", "retagged"),
    ],
    "feeder_kwh_bridge": [
        ("21a", 52, 0, 0, -10, 42),
        ("21", 0, 0, 0, 0, 0),
        ("35b", 50, 0, 40, 10, 20),
        (None, 200, 200, 200, 0, 200),
    ],
    "connection_versions": [
        (1, "a", "zz1", NINE, TEN, "Active", Decimal(1)),
        (3, "a", "zz1", TEN, ELEVEN, "Active", Decimal(3)),
        (6, "b", "mt1", NINE, None, "Active", Decimal(1)),
    ],
    "draw_calibration": [("hps", 1, 1.1, 2, 1.21)],
}

# Predicates that restrict large results to the rows listed in EXPECTED.
RESULT_FILTERS = {
    "inventory_column_profile": "export_name = 'current' AND column_name IN ('pole', 'wattage', 'street')",
    "feeder_monthly_load": "month_num = 3",
    "substation_nightly_load": "month_num = 3 AND day_num = 1",
    "approx_kwh_quantiles": "month_num = 3",
    "prorated_rental_kwh": "month_num = 3",
    "connected_lights_by_month": "month_start BETWEEN '2019-12-01' AND '2020-01-01'",
}


@pytest.fixture(scope="module")
def village_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("village"), **INPUT_TABLES)


def sort_rows(rows):
    return sorted(
        map(tuple, rows),
        key=lambda row: [str(value) for value in row if not isinstance(value, float)],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(spark, village_dir, name):
    actual = (
        named_queries()[name](spark, village_dir)
        .filter(RESULT_FILTERS.get(name, "true"))
        .collect()
    )
    assert sort_rows(actual) == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in sort_rows(EXPECTED[name])
    ]


def test_almanac_bias_uses_local_darkness_hours_near_equator(spark, village_dir):
    row = (
        named_queries()["almanac_bias"](spark, village_dir)
        .filter("substation_key = '35' AND month_num = 3")
        .first()
    )
    local_kwh = 0.1 * 31 * 11.9
    assert row[2:] == pytest.approx((20, local_kwh, 20 / local_kwh - 1), rel=0.01)

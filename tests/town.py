"""Test data for a synthetic town with hand-calculated estimates. Each row covers one estimation rule."""

from datetime import date, datetime
from decimal import Decimal

CONNECTED = datetime(2020, 1, 15, 9, 30)
STILL_CONNECTED = datetime(1900, 1, 1)

# Inputs: location, equipment, status, light count. Expected: rate, March kWh.
ESTIMATED_CONNECTIONS = {
    "the newest rate wins": ("L1", "zz01", "Active", 2, "R250", 186),
    "history at a former location is ignored": ("L2", "zz02", "Active", 1, "R039", 15),
    "shared equipment takes the other location's rate": (
        "L3",
        "zz03",
        "Active",
        1,
        "R150",
        56,
    ),
    "that other location keeps it": ("L4", "zz03", "Active", 1, "R150", 56),
    "no history": ("L5", "zz05", "Active", 1, None, None),
    "an unknown rate": ("L6", "zz06", "Active", 1, "NOPE", None),
    "no number of lights": ("L7", "zz07", "Active", None, "R150", None),
    "case and spaces do not count, and 3728.5 rounds up": (
        "L8",
        "ZZ08",
        "ACTIVE ",
        10,
        "r1000 ",
        3729,
    ),
    "a tie takes the smaller code": ("L9", "zz09", "Active", 1, "R150", 56),
    "a null on the newest row stands": ("L11", "zz11", "Active", 1, None, None),
    "no lights is zero, not null": ("L12", "zz12", "Active", 0, "R150", 0),
}
OTHER_CONNECTIONS = [("L0", "zz02", "Disconnected", 1), ("L10", "mt10", "Active", 1)]

# Inputs: ID, tag, subtype, power draw, watts, circuit. Expected: account, substation, feeder, March kWh.
ESTIMATED_LIGHTS = [
    (1, "A1", "Streetlight", 0.039, 100, "21B4", "A1-1", "21", "B4", "15"),
    (2, None, "Decorative Streetlight", 39.0, 39, "21", "-2", "21", None, "15"),
    (3, "A3", "Streetlight", 0.0, 150, "7", "A3-3", None, None, "56"),
    (4, "A4", "Streetlight", 1.0, None, None, "A4-4", None, None, "373"),
    (5, "A5", "Streetlight", None, 0, "21 ", "A5-5", "21", None, None),
    (6, "", "STREETLIGHT ", 1.0001, 250, "21B4 ", "-6", "21", "B4", "93"),
    (8, "A8", "Streetlight", -0.5, None, "", "A8-8", None, None, None),
    (9, "A9", "Streetlight", 0.001, 400, "35A", "A9-9", "35", "A", "0"),
]
OTHER_LIGHTS = [
    (7, "A7", "Rental Light", 0.1, 100, "21B4"),
    (10, "A10", None, 0.1, 100, "35A"),
]


def connection(location, equipment, status="Active", lights=1) -> tuple:
    return (
        location,
        equipment,
        CONNECTED,
        STILL_CONNECTED,
        status,
        None if lights is None else Decimal(lights),
    )


def light(
    light_id, tag="T", subtype="Streetlight", draw=None, watts=100, circuit="21B4"
) -> dict:
    return {
        "object_id_1": light_id,
        "tag_number": tag,
        "subtype_cd": subtype,
        "kwh_hr": draw,
        "wattage": watts,
        "circuit": circuit,
        "date_installed": date(2019, 7, 4),
    }


def make_town_tables(**extra_rows: list) -> dict[str, list]:
    """Return the town's tables with `extra_rows` appended. February has 336 hours of darkness and March 372.85."""
    tables = {
        "billing_connections": [
            connection(*row[:4])
            for row in [*ESTIMATED_CONNECTIONS.values(), *OTHER_CONNECTIONS]
        ],
        "billing_equipment": [("zz01", "FLOOD"), ("zz03", "POST")],
        "rate_history": [
            ("L1", "zz01", 1, "R150"),
            ("L1", "zz01", 2, "R250"),
            ("L2", "zz02", 1, "R039"),
            ("L0", "zz02", 9, "R1000"),
            ("L3", "zz03", 1, "R039"),
            ("L4", "zz03", 2, "R150"),
            ("L6", "zz06", 1, "NOPE"),
            ("L7", "zz07", 1, "R150"),
            ("L8", "zz08", 1, "r1000 "),
            ("L9", "zz09", 4, "R250"),
            ("L9", "zz09", 4, "R150"),
            ("L11", "zz11", 1, "R150"),
            ("L11", "zz11", 2, None),
            ("L12", "zz12", 1, "R150"),
        ],
        "rate_wattage": [
            (f"R{watts:03d}", "S", "Sodium", watts, 70)
            for watts in (39, 150, 250, 1000)
        ],
        "darkness_daily": [
            *((2, day, Decimal(12)) for day in range(1, 29)),
            *((3, day, Decimal("12.85" if day == 1 else 12)) for day in range(1, 32)),
        ],
        "street_lights": [light(*row[:6]) for row in ESTIMATED_LIGHTS + OTHER_LIGHTS],
    }
    return {
        name: tables.get(name, []) + extra_rows.get(name, [])
        for name in tables | extra_rows
    }

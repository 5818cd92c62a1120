"""Staging layer: projections of the raw tables used by the estimate.

Each relation has a fixed select list, so new raw columns are not exposed until they are added here.
The lists are SQL expressions because they define both the DataFrames and the catalog views.
"""

from pyspark.sql import DataFrame

from duskwatt.schemas import INVENTORY, LAMP_WIDTH, RATE_WIDTH

# A circuit code is a two-character substation code followed by the feeder. Missing parts are null.
SUBSTATION = "if(length(rtrim(circuit)) < 2, NULL, left(circuit, 2)) AS substation"
FEEDER = "nullif(substring(rtrim(circuit) FROM 3), '') AS feeder"

SELECT_LISTS = {
    "connections": (
        "location_id",
        "equipment_id",
        "connection_date",
        "disconnection_date",
        "connection_status",
        "fixed_mult",
    ),
    "equipment": ("equipment_id", "equip_class"),
    "rate_history": ("location_id", "equipment_id", "connect_seq", "rate1"),
    "rate_wattage": (
        f"left(BillRate, {RATE_WIDTH}) AS bill_rate",
        f"left(ESRate, {RATE_WIDTH}) AS es_rate",
        f"left(LightType, {LAMP_WIDTH}) AS light_type",
        "Wattage AS wattage",
        "NominalWattage AS nominal_wattage",
    ),
    "darkness_daily": ("month_num", "day_num", "darkness_hours"),
    "street_lights": (*INVENTORY.names, SUBSTATION, FEEDER),
}


def stage(table_name: str, raw_df: DataFrame) -> DataFrame:
    """Apply the table's staging projection, returning one row per raw row."""
    return raw_df.selectExpr(*SELECT_LISTS[table_name])


def split_circuit(lights_df: DataFrame) -> DataFrame:
    """Add `substation` and `feeder` columns parsed from `circuit`."""
    return lights_df.selectExpr("*", SUBSTATION, FEEDER)

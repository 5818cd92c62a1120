"""Service periods derived from billing connections, for analyses based on dates rather than status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskwatt.functions.columns import truncate_to_integer
from duskwatt.functions.dates import recorded_day
from duskwatt.functions.text import match_key


def build_service_periods(billing_connections: DataFrame) -> DataFrame:
    """Return each connection's untruncated location and equipment keys, service dates and integer `lights` count.

    `start_day` is inclusive and `end_day` is exclusive. Either is null if billing has no date for it.
    """
    return billing_connections.select(
        match_key("location_id").alias("location_key"),
        match_key("equipment_id").alias("equipment_key"),
        recorded_day("connection_date").alias("start_day"),
        recorded_day("disconnection_date").alias("end_day"),
        truncate_to_integer("consumption", "long").alias("lights"),
    )


def get_class_keys(billing_equipment: DataFrame) -> DataFrame:
    """Return the minimum `class_key` per `equipment_key`, or null if the equipment has no class."""
    return billing_equipment.groupBy(
        match_key("equipment_id").alias("equipment_key")
    ).agg(F.min(match_key("equipment_class")).alias("class_key"))

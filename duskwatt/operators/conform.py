"""Conform billing source tables to the typed lighting schemas of the raw layer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from duskwatt.functions.columns import truncate_to_integer
from duskwatt.functions.dates import cast_date
from duskwatt.functions.text import bounded_string
from duskwatt.rules import DEFAULT_RULES, Rules
from duskwatt.schemas import CLASS_WIDTH, ID_WIDTH, RATE_WIDTH, STATUS_WIDTH


def filter_prefix(billing_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter billing rows to lights, excluding meters. The predicate is pushed down to Parquet and JDBC sources."""
    return billing_df.filter(rules.is_light())


def truncated_key(id_column: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the join key for a billing ID, applying the same truncation as the load."""
    return rules.key(bounded_string(id_column, ID_WIDTH))


def conform_connections(
    billing_connections: DataFrame, extra: Sequence[Column] = ()
) -> DataFrame:
    """Truncate IDs and status, cast timestamps to dates, and map `consumption` to the light count `fixed_mult`."""
    return billing_connections.select(
        bounded_string("location_id", ID_WIDTH).alias("location_id"),
        bounded_string("equipment_id", ID_WIDTH).alias("equipment_id"),
        cast_date("connection_date").alias("connection_date"),
        cast_date("disconnection_date").alias("disconnection_date"),
        bounded_string("connection_status", STATUS_WIDTH).alias("connection_status"),
        truncate_to_integer("consumption").alias("fixed_mult"),
        *extra,
    )


def conform_equipment(
    billing_equipment: DataFrame, extra: Sequence[Column] = ()
) -> DataFrame:
    """Truncate the equipment ID and class to their schema widths."""
    return billing_equipment.select(
        bounded_string("equipment_id", ID_WIDTH).alias("equipment_id"),
        bounded_string("equipment_class", CLASS_WIDTH).alias("equip_class"),
        *extra,
    )


def conform_rate_history(
    rate_history: DataFrame, extra: Sequence[Column] = ()
) -> DataFrame:
    """Truncate the IDs and rate code to their schema widths."""
    return rate_history.select(
        bounded_string("location_id", ID_WIDTH).alias("location_id"),
        bounded_string("equipment_id", ID_WIDTH).alias("equipment_id"),
        truncate_to_integer("connect_seq").alias("connect_seq"),
        bounded_string("rate_code", RATE_WIDTH).alias("rate1"),
        *extra,
    )

"""Extract definitions for the three billing tables, including their schemas and constraints."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskwatt.operators.conform import (
    conform_connections,
    conform_equipment,
    conform_rate_history,
    filter_prefix,
)
from duskwatt.operators.quality import Constraints
from duskwatt.rules import DEFAULT_RULES, Rules
from duskwatt.schemas import CLASS_WIDTH, ID_WIDTH, RATE_WIDTH, STATUS_WIDTH
from duskwatt.sources.tables import Sources


@dataclass(frozen=True)
class Extract:
    """Configuration for loading a raw table from a billing source table."""

    table: str
    source: str
    conform: Callable[[DataFrame, Sequence[Column]], DataFrame]
    constraints: Constraints
    widths: Mapping[str, int]
    extra_columns: tuple[tuple[str, str], ...] = ()

    def rows(self, sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
        extra_columns = [
            F.expr(expression).alias(name) for name, expression in self.extra_columns
        ]
        return self.conform(filter_prefix(sources(self.source), rules), extra_columns)

    def with_column(self, name: str, expression: str) -> "Extract":
        """Return a copy with an extra column, defined by a SQL expression over the billing table."""
        return replace(self, extra_columns=(*self.extra_columns, (name, expression)))


CONNECTIONS = Extract(
    "connections",
    "billing_connections",
    conform_connections,
    Constraints(not_null=("location_id", "equipment_id")),
    {
        "location_id": ID_WIDTH,
        "equipment_id": ID_WIDTH,
        "connection_status": STATUS_WIDTH,
    },
)
EQUIPMENT = Extract(
    "equipment",
    "billing_equipment",
    conform_equipment,
    Constraints(not_null=("equipment_id",), primary_key=("equipment_id",)),
    {"equipment_id": ID_WIDTH, "equip_class": CLASS_WIDTH},
)
RATE_HISTORY = Extract(
    "rate_history",
    "rate_history",
    conform_rate_history,
    Constraints(not_null=("location_id", "equipment_id", "connect_seq")),
    {"location_id": ID_WIDTH, "equipment_id": ID_WIDTH, "rate1": RATE_WIDTH},
)

BILLING_EXTRACTS = (CONNECTIONS, EQUIPMENT, RATE_HISTORY)


def build_raw_rows(
    sources: Sources, table_name: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the rows for any of the six raw tables from the current sources, without enforcing constraints."""
    for extract in BILLING_EXTRACTS:
        if extract.table == table_name:
            df = extract.rows(sources, rules)
            if rules.equipment_prefix is None:
                return df
            # The prefix filter already drops null IDs. A non-nullable column lets the optimizer skip null-check scans.
            return df.fillna({"equipment_id": ""})
    return sources(table_name)

"""Utility-specific business rules for identifying lights and matching text."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from duskwatt.functions.columns import ColumnOrName, as_column
from duskwatt.functions.text import match_key, starts_with


@dataclass(frozen=True)
class Rules:
    """Filtering and matching rules for the energy estimates.

    Attributes:
        equipment_prefix: Billing id prefix that identifies lights. `None` matches every row, including null ids.
        active_status: The connection status to estimate. Dates never determine whether a connection is active.
        street_subtypes: The inventory subtypes that count as street lights.
        max_draw_kw: Maximum valid measured draw. Larger values are treated as a wattage entered in the wrong column.
        ignore_case: Whether ids, codes and labels match case-insensitively. Trailing spaces are always ignored.
    """

    equipment_prefix: str | None = "zz"
    active_status: str = "Active"
    street_subtypes: tuple[str, ...] = ("Streetlight", "Decorative Streetlight")
    max_draw_kw: float = 1.0
    ignore_case: bool = True

    def key(self, text: ColumnOrName) -> Column:
        return match_key(text, self.ignore_case)

    def is_light(self, equipment_id: ColumnOrName = "equipment_id") -> Column:
        if self.equipment_prefix is None:
            return F.lit(True)
        return starts_with(equipment_id, self.equipment_prefix, self.ignore_case)

    def is_active(self, status: ColumnOrName = "connection_status") -> Column:
        return self._is_one_of(status, (self.active_status,))

    def is_street_light(self, subtype: ColumnOrName = "subtype_cd") -> Column:
        return self._is_one_of(subtype, self.street_subtypes)

    def is_measured(self, draw: ColumnOrName = "kwh_hr") -> Column:
        draw = as_column(draw)
        return (draw > 0) & (draw <= self.max_draw_kw)

    def _is_one_of(self, text: ColumnOrName, labels: tuple[str, ...]) -> Column:
        keys = [
            (label.lower() if self.ignore_case else label).rstrip(" ")
            for label in labels
        ]
        return self.key(text).isin(keys)


DEFAULT_RULES = Rules()

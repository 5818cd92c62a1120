"""Energy calculations: power multiplied by hours of darkness.

Hours are exact to four decimal places. Per-light estimates use fixed-point ticks of 0.0001 h, so the product
is exact in 64-bit integers, which Spark multiplies many times faster than high-precision decimals.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from duskwatt.functions.columns import ColumnOrName, as_column, integer_divide
from duskwatt.rules import DEFAULT_RULES, Rules

TICKS_PER_HOUR = 10_000
_WATT_TICKS_PER_KWH = 1000 * TICKS_PER_HOUR


def hour_ticks(hours: ColumnOrName) -> Column:
    """Convert decimal hours to integer ticks."""
    return (as_column(hours) * TICKS_PER_HOUR).cast("long")


def energy_kwh(watts: ColumnOrName, lamp_ticks: ColumnOrName) -> Column:
    """Compute exact, unrounded kWh for lamps of the same wattage from their total burn time in ticks."""
    watt_ticks = (as_column(watts) * as_column(lamp_ticks)).cast("decimal(19,0)")
    return watt_ticks * F.lit(Decimal(1) / _WATT_TICKS_PER_KWH)


def whole_kwh(watts: ColumnOrName, lamp_ticks: ColumnOrName) -> Column:
    """Compute `energy_kwh` rounded half away from zero, as a bigint.

    Multiples of 1,000 lamp-hours are split off before multiplying, so overflow only occurs if the result
    itself is too large.
    """
    watts = as_column(watts)
    lamp_ticks = as_column(lamp_ticks)
    remainder = watts * (lamp_ticks % _WATT_TICKS_PER_KWH)
    remainder_kwh = integer_divide(
        remainder, _WATT_TICKS_PER_KWH // 2
    ) - integer_divide(remainder, _WATT_TICKS_PER_KWH)
    return watts * integer_divide(lamp_ticks, _WATT_TICKS_PER_KWH) + remainder_kwh


def round_kwh(kwh: ColumnOrName) -> Column:
    """Round a double or decimal half away from zero, returning a bigint.

    Two truncating casts give the same result as `round` but avoid formatting each double as a decimal string.
    """
    kwh = as_column(kwh)
    return (kwh * 2).cast("long") - kwh.cast("long")


def guarded_fallback(
    measured: Column, nameplate: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Return `measured` if `kwh_hr` is plausible, else `nameplate` if `wattage` is positive, else null."""
    return F.when(rules.is_measured(), measured).when(F.col("wattage") > 0, nameplate)


def draw_kw(rules: Rules = DEFAULT_RULES) -> Column:
    """Return a street light's measured or nameplate power draw in kW, or null if neither is usable."""
    return guarded_fallback(F.col("kwh_hr"), F.col("wattage") / 1000, rules)

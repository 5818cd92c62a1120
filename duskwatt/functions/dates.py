"""Helpers for billing dates and the report month."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from duskwatt.functions.columns import ColumnOrName, as_column

# The billing system's sentinel for a missing date, most often meaning "still connected".
PLACEHOLDER_DATE = "1900-01-01"


def cast_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def recorded_day(timestamp: ColumnOrName) -> Column:
    """Cast a billing timestamp to a date, replacing the placeholder date with null."""
    return F.nullif(cast_date(timestamp), cast_date(F.lit(PLACEHOLDER_DATE)))


def iso_date(column: ColumnOrName) -> Column:
    """Format a date as a yyyy-mm-dd string, regardless of the session time zone."""
    return cast_date(column).cast("string")


def _to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_timestamp_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal for comparison with billing timestamps, which are naive UTC."""
    return F.lit(_to_naive_utc(timestamp).isoformat()).cast("timestamp_ntz")


def report_month(
    override: int | str | None = None, run_at: datetime | None = None
) -> int:
    """Return the report month: `override` if given, otherwise the UTC month in which the run started.

    A naive `run_at` is treated as UTC. Raises `ValueError` if `override` is not an integer from 1 to 12.
    """
    if override is None:
        return _to_naive_utc(run_at or datetime.now(timezone.utc)).month
    digits = str(override).strip()
    if not (digits.isdecimal() and 1 <= int(digits) <= 12):
        raise ValueError(
            f"The report month must be a whole number from 1 to 12, not {override!r}"
        )
    return int(digits)

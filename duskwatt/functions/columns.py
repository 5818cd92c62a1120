"""General-purpose column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def total(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 for a group with no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def truncate_to_integer(value: ColumnOrName, data_type: str = "int") -> Column:
    """Truncate a number toward zero. In ANSI mode, overflowing `data_type` fails the job."""
    return as_column(value).cast(data_type)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide and truncate toward zero, without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))

"""Data quality checks for nulls and duplicate keys. Each check returns its violations and passes if there are none."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskwatt.functions.columns import total
from duskwatt.rules import DEFAULT_RULES, Rules


def _comparison_keys(
    df: DataFrame, columns: Sequence[str], rules: Rules
) -> list[Column]:
    dtypes = dict(df.dtypes)
    return [
        rules.key(name).alias(name) if dtypes[name] == "string" else F.col(name)
        for name in columns
    ]


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where `column` is null. Blank strings do not count as null."""
    return df.filter(F.col(column).isNull())


def check_unique_combination(
    df: DataFrame, columns: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return duplicate combinations of `columns` with their `row_count`. Nulls compare as equal."""
    counts_df = df.groupBy(_comparison_keys(df, columns, rules)).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    return counts_df.filter(F.col("row_count") > 1)


def check_unique(df: DataFrame, column: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return duplicate non-null values of `column` with their `row_count`."""
    return check_unique_combination(
        df.filter(F.col(column).isNotNull()), [column], rules
    )


@dataclass(frozen=True)
class Constraints:
    """A table's not-null and primary key constraints. Parquet enforces neither, so they are checked at load time."""

    not_null: tuple[str, ...] = ()
    primary_key: tuple[str, ...] = ()


def count_violations(
    df: DataFrame, constraints: Constraints, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a single row with the `violating_rows` count. A row that violates several constraints counts once."""
    required_cols = dict.fromkeys(constraints.not_null + constraints.primary_key)
    has_null = reduce(
        or_, (F.col(name).isNull() for name in required_cols), F.lit(False)
    )
    if not constraints.primary_key:
        return df.filter(has_null).agg(F.count(F.lit(1)).alias("violating_rows"))
    counts_df = df.groupBy(_comparison_keys(df, constraints.primary_key, rules)).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(has_null).alias("_incomplete")
    )
    violation_count = F.when(F.col("_rows") > 1, F.col("_rows")).otherwise(
        F.col("_incomplete")
    )
    return counts_df.agg(total(violation_count).alias("violating_rows"))

"""Join helpers that keep partitions balanced when keys are skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = "salts"

# Maximum number of salt buckets per join key.
_SALT_COUNT = 4096


def splittable_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that stays eligible for AQE skew join optimization.

    Spark splits a skewed partition only if both sides were shuffled specifically for this join and no
    downstream operator relies on its partitioning. An adjacent aggregate or join on the same key prevents
    this, leaving the hot key in one task. Also joining on a hash of the keys, seeded by the input column
    names, gives the join its own partitioning. A side that Spark measures as small is still broadcast.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    mismatched_keys = [key for key in keys if left_types[key] != right_types[key]]
    if mismatched_keys:
        raise TypeError(
            f"Join keys must have the same type on both sides: {', '.join(mismatched_keys)}"
        )

    right_aliases = {key: f"_right_{key}" for key in keys}
    seed = crc32(" ".join([*left_types, how, *right_types]).encode())
    hash_exprs = [
        f"xxhash64({seed}, {', '.join(f'`{name}`' for name in names)})"
        for names in (keys, right_aliases.values())
    ]
    key_conditions = [
        f"`{key}` {'<=>' if nulls_match else '='} `{right_key}`"
        for key, right_key in right_aliases.items()
    ]
    condition = F.expr(" AND ".join([" = ".join(hash_exprs), *key_conditions]))
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def salt_sql(salt_by: str) -> str:
    return f"pmod(xxhash64(`{salt_by}`), {_SALT_COUNT})"


def _salt(salt_by: str) -> Column:
    return F.expr(salt_sql(salt_by))


def collect_salts(salt_by: str) -> Column:
    """Return an aggregate expression that collects each group's distinct salts, as required by `salted_join`."""
    return F.collect_set(_salt(salt_by)).alias(SALTS)


def salted_join(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to an aggregate of itself, salting on `salt_by` to distribute each key's rows across tasks.

    `summary_df` must include `collect_salts(salt_by)` computed over the same rows. Each summary row is replicated
    once per salt, so a typical key needs one copy and only hot keys need many. Hot keys need not be known upfront.
    """
    replicated_df = summary_df.withColumn(SALTS, F.explode(SALTS))
    return splittable_join(
        df.withColumn(SALTS, _salt(salt_by)), replicated_df, [*keys, SALTS], how
    ).drop(SALTS)


def cross_join_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the Cartesian product of `df` and a calendar table.

    The calendar (one row per month or day of a year) is collected into a single array by a scalar subquery
    and exploded, which avoids shuffling or joining `df`.
    """
    calendar_array_df = calendar.agg(F.collect_list(F.struct(*calendar.columns)))
    return df.select("*", F.inline(calendar_array_df.scalar()))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

"""Order-dependent operations on groups too large for a single task.

A window function processes an entire group in one task. These functions instead split each group into range
buckets (bands) along its sort order, process each band separately, and exchange only per-band summaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from duskwatt.functions.columns import ColumnOrName
from duskwatt.operators.joins import splittable_join
from duskwatt.sources.scratch import materialize

_BAND = "_band"


def group_for_sort_aggregate(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group rows for sort-based aggregation, which Spark uses for string, struct and set aggregates.

    Sorting is fast only when the eight-byte prefix of the first key distinguishes groups, so composite keys
    are prefixed with their hash. Select the required columns afterwards to drop the hash.
    """
    return (
        rows.groupBy(F.xxhash64(*keys), *keys) if len(keys) > 1 else rows.groupBy(*keys)
    )


def min_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    carry: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the first row per key, sorted by `order` and then `carry`, ascending with nulls first.

    The result contains the keys, the `order` columns passed by name, `carry`, and the extra aggregates in `also`.
    Partial aggregation means each task shuffles only one row per key, regardless of its input size.
    """
    sort_cols = [col for col in order if not (isinstance(col, str) and col in keys)]
    sort_fields = [
        col if isinstance(col, str) else col.alias(f"_{index}")
        for index, col in enumerate(sort_cols)
    ]
    output_cols = [
        f"_least.{name}" for name in [*sort_cols, *carry] if isinstance(name, str)
    ]
    min_df = group_for_sort_aggregate(rows, keys).agg(
        F.min(F.struct(*sort_fields, *carry)).alias("_least"),
        F.struct(*also).alias("_also"),
    )
    return min_df.select(*keys, *output_cols, "_also.*")


def max_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the last row per key, sorted by `order` and then `carry`. See `min_row_per_key`."""
    return (
        group_for_sort_aggregate(rows, keys)
        .agg(F.max(F.struct(*order, *carry)).alias("_most"))
        .select(*keys, "_most.*")
    )


def with_lead(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    band: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Add column `name` with the next row's `value` for the same key, or null on the key's last row.

    `value` must be non-null, `order` must be unique within a key, and `band` must bucket `order` into ranges.
    Only the first and last row of each band share a window partition with rows from other bands.
    """
    band_window = Window.partitionBy(*keys, _BAND).orderBy(order)
    banded_df = rows.withColumn(_BAND, band).select(
        "*",
        F.lead(value).over(band_window).alias(name),
        F.lag(order).over(band_window).alias("_previous"),
    )
    is_interior_row = F.col(name).isNotNull() & F.col("_previous").isNotNull()
    cross_band_window = Window.partitionBy(
        *keys, F.when(is_interior_row, F.col(_BAND))
    ).orderBy(order)
    return banded_df.withColumn(
        name, F.coalesce(name, F.lead(value).over(cross_band_window))
    ).drop(_BAND, "_previous")


def with_preceding_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    band: Column,
    **amounts: Column,
) -> DataFrame:
    """Add a running total per key for each named amount, excluding the current row. Null keys form a group.

    `band` must be non-decreasing when rows are sorted by `order`.
    """
    banded_df = rows.withColumn(_BAND, band)
    preceding_bands = (
        Window.partitionBy(*keys)
        .orderBy(_BAND)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        banded_df.groupBy(*keys, _BAND)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *keys,
            _BAND,
            *(F.sum(name).over(preceding_bands).alias(name) for name in amounts),
        )
    )
    preceding_rows = (
        Window.partitionBy(*keys, _BAND)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = {
        name: F.zeroifnull(name) + F.zeroifnull(F.sum(amount).over(preceding_rows))
        for name, amount in amounts.items()
    }
    return (
        splittable_join(banded_df, offsets, [*keys, _BAND], nulls_match=True)
        .withColumns(running_totals)
        .drop(_BAND)
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a 1-based row number per key, for sort orders with no natural bands.

    Range partitions serve as the bands. Their boundaries are sampled, so the partition assignments are
    materialized before use. The input partition ID acts as a salt to distribute identical rows.
    """
    partitioned_df = rows.withColumn(
        "_slice", F.spark_partition_id()
    ).repartitionByRange(*keys, *order, "_slice")
    banded_df = materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))
    numbered_df = with_preceding_sums(
        banded_df, keys, order, F.col("_slice"), **{name: F.lit(1)}
    )
    return numbered_df.withColumn(name, F.col(name) + 1).drop("_slice")


def lower_median(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the exact median `value` and total `count` per key, using the lower middle value for even counts.

    `counts` is a frequency table with one row per key and distinct value, and its `count`. This suits
    low-cardinality values such as wattages, since only the distinct values are shuffled.
    """
    key_window = Window.partitionBy(*keys)
    cumulative_df = counts.withColumns(
        {
            "_all": F.sum("count").over(key_window),
            "_up_to": F.sum("count").over(key_window.orderBy(value)),
        }
    )
    upper_half_df = cumulative_df.filter(F.col("_up_to") * 2 >= F.col("_all"))
    return upper_half_df.groupBy(*keys).agg(
        F.min(value).alias(value), F.max("_all").alias("count")
    )

"""Rate history reports: rate transitions, distinct counts per rate, and frequent keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duskwatt.functions.text import match_key
from duskwatt.operators.ordering import with_lead
from duskwatt.operators.rates import PAIR_KEY_COLUMNS, with_pair_keys

# The history of each location/equipment pair is sorted in bands of 2 ** 16 sequence numbers.
_SEQUENCE_BAND_BITS = 16

# 2 ** 15 HyperLogLog registers give a standard error of about 0.6%.
_HLL_PRECISION = 15

# Tracking this many ids bounds the frequent-items sketch's count error at 0.05% of the rows.
_MAX_TRACKED_IDS = 6000
_MERGE_GROUPS = 256


def rate_transitions(history: DataFrame) -> DataFrame:
    """Count connection transitions between rates. Sequence ties resolve to the smallest rate code."""
    deduplicated = (
        with_pair_keys(history.dropna())
        .groupBy(*PAIR_KEY_COLUMNS, "connect_seq")
        .agg(F.min(match_key("rate_code")).alias("from_rate"))
    )
    band = F.shiftright("connect_seq", _SEQUENCE_BAND_BITS)
    transitions = (
        with_lead(
            deduplicated,
            PAIR_KEY_COLUMNS,
            order="connect_seq",
            band=band,
            value="from_rate",
            name="to_rate",
        )
        .filter(F.col("from_rate") != F.col("to_rate"))
        .groupBy("from_rate", "to_rate")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct(*PAIR_KEY_COLUMNS).alias("connections"),
        )
    )
    return transitions.withColumn(
        "share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_rate"))
    )


def estimate_distinct_per_rate(history: DataFrame) -> DataFrame:
    """Estimate distinct locations and equipment per rate and overall, using one scan and one small shuffle."""

    def build_sketch(id_column: str) -> Column:
        # Hash first so that blank ids are counted; the sketch ignores empty strings.
        hashed = F.when(F.col(id_column).isNotNull(), F.xxhash64(match_key(id_column)))
        return F.hll_sketch_agg(hashed, _HLL_PRECISION)

    per_rate = history.groupBy(match_key("rate_code").alias("rate_key")).agg(
        F.count("*").alias("rows"),
        build_sketch("location_id").alias("locations"),
        build_sketch("equipment_id").alias("equipment"),
    )
    distinct_counts = per_rate.rollup("rate_key").agg(
        F.when(F.grouping_id() == 0, "rate").otherwise("total").alias("grain"),
        F.sum("rows").alias("history_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("locations", "equipment")
        ),
    )
    return distinct_counts.select(
        "grain", "rate_key", "history_rows", "locations", "equipment"
    )


def find_frequent_keys(history: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find equipment and location ids that occur in at least `min_share` of rows, to within 0.05% of the rows.

    Each task builds a frequent-items sketch, so the raw ids are never shuffled. The sketches are merged in
    two stages, which bounds the final task's work regardless of the number of input partitions.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError("The sketch can only find ids on 0.1% of the rows or more")
    ids = history.select(
        (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        F.stack(
            F.lit(2),
            F.lit("equipment"),
            match_key("equipment_id"),
            F.lit("location"),
            match_key("location_id"),
        ).alias("key_kind", "key_value"),
    )
    sketches = (
        ids.groupBy("key_kind", "merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(key_value, {_MAX_TRACKED_IDS}) AS sketch"),
        )
        .groupBy("key_kind")
        .agg(
            F.sum("rows").alias("rows"),
            F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_IDS}) AS sketch"),
        )
    )
    candidates = sketches.selectExpr(
        "key_kind",
        "rows",
        f"inline(approx_top_k_estimate(sketch, {_MAX_TRACKED_IDS})) AS (key_value, row_estimate)",
    )
    is_frequent = F.col("key_value").isNotNull() & (
        F.col("row_estimate") >= F.col("rows") * min_share
    )
    return candidates.filter(is_frequent).drop("rows")

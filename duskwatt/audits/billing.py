"""Data quality checks for the billing tables: null and duplicate keys, referential integrity and date conflicts."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duskwatt.functions.dates import cast_date, recorded_day
from duskwatt.functions.text import left_chars, match_key
from duskwatt.operators.conform import truncated_key
from duskwatt.operators.graph import connected_components
from duskwatt.operators.joins import (
    salted_join,
    collect_salts,
    splittable_join,
    union_all,
)
from duskwatt.operators.rates import PAIR_KEY_COLUMNS, with_pair_keys
from duskwatt.operators.stays import build_service_periods
from duskwatt.plans.extracts import BILLING_EXTRACTS
from duskwatt.rules import DEFAULT_RULES, Rules
from duskwatt.schemas import STATUS_WIDTH
from duskwatt.sources.scratch import materialize
from duskwatt.sources.tables import Sources


def _explode_violations(
    df: DataFrame, label_column: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per input row and matching violation condition, with its label in `label_column`."""
    labels = F.array(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
    invalid_rows = df.filter(reduce(or_, conditions.values()))
    return invalid_rows.withColumn(label_column, F.explode(labels)).filter(
        F.col(label_column).isNotNull()
    )


def _is_light(equipment_column: str, rules: Rules) -> Column:
    return F.coalesce(rules.is_light(equipment_column), F.lit(False))


def missing_ids(sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per null in a required billing column. Only violations on lighting rows block a load."""
    id_columns = ["location_id", "equipment_id", "connect_seq"]
    violations = union_all(
        _explode_violations(
            sources(extract.source),
            "column_name",
            {name: F.col(name).isNull() for name in extract.constraints.not_null},
        ).withColumn("table_name", F.lit(extract.source))
        for extract in BILLING_EXTRACTS
    )
    return violations.select(
        "table_name",
        "column_name",
        *id_columns,
        _is_light("equipment_id", rules).alias("blocks_load")
    )


def duplicate_equipment(
    billing_equipment: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find equipment ids that are duplicated after truncation to their load width, with row and class counts."""
    class_counts = billing_equipment.groupBy(
        truncated_key("equipment_id", rules).alias("equipment_key"),
        rules.key("equipment_class").alias("class_key"),
    ).count()
    return (
        class_counts.filter(F.col("equipment_key").isNotNull())
        .groupBy("equipment_key")
        .agg(
            F.sum("count").alias("row_count"), F.count("class_key").alias("class_count")
        )
        .filter(F.col("row_count") > 1)
        .withColumn("blocks_load", _is_light("equipment_key", rules))
    )


def duplicate_connections(
    billing_connections: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find duplicate (location, equipment) pairs. A light with two active rows would be double counted."""
    is_active = rules.is_active(left_chars("connection_status", STATUS_WIDTH))
    return (
        billing_connections.groupBy(
            truncated_key("location_id", rules).alias("location_key"),
            truncated_key("equipment_id", rules).alias("equipment_key"),
        )
        .agg(
            F.count("*").alias("row_count"), F.count_if(is_active).alias("active_rows")
        )
        .filter(F.col("row_count") > 1)
        .withColumn(
            "blocks_mart",
            (F.col("active_rows") > 1) & _is_light("equipment_key", rules),
        )
    )


# Reference name -> (key columns, problem if a key is only in the first table, problem if it is only in the second).
_REFERENCES = {
    "pair": (
        PAIR_KEY_COLUMNS,
        "connection_without_history",
        "history_without_connection",
    ),
    "equipment": (
        ["equipment_key"],
        "connection_without_equipment",
        "equipment_without_connection",
    ),
    "rate": (["rate_key"], "unknown_rate", "unused_rate"),
}
_REFERENCE_KEYS = [*PAIR_KEY_COLUMNS, "rate_key"]


def _explode_references(df: DataFrame, **is_first: bool) -> DataFrame:
    """Return one row per input row and named reference, skipping references with a null key column.

    `is_first` maps each reference name to whether `df` is the first table of that reference.
    """

    def build_reference_struct(reference: str) -> Column:
        keys = _REFERENCES[reference][0]
        null_string = F.lit(None).cast("string")
        values = [
            (F.col(key) if key in keys else null_string).alias(key)
            for key in _REFERENCE_KEYS
        ]
        fields = F.struct(
            F.lit(reference).alias("reference"),
            F.lit(is_first[reference]).alias("is_first"),
            *values
        )
        return F.when(~reduce(or_, map(F.isnull, keys)), fields)

    return df.select(F.inline(F.array(*map(build_reference_struct, is_first)))).filter(
        "reference IS NOT NULL"
    )


def find_orphan_keys(
    connections: DataFrame,
    equipment: DataFrame,
    history: DataFrame,
    rate_wattage: DataFrame,
) -> DataFrame:
    """Find keys that exist in one table but not in its related table, with the row count for each.

    Each table is scanned once, and all references are counted in a single aggregation.
    """

    def add_keys_and_drop_null_locations(df: DataFrame) -> DataFrame:
        return with_pair_keys(df.filter(F.col("location_id").isNotNull()))

    connections = add_keys_and_drop_null_locations(connections)
    history = add_keys_and_drop_null_locations(history).withColumn(
        "rate_key", match_key("rate_code")
    )
    equipment_keys = equipment.select(match_key("equipment_id").alias("equipment_key"))
    rate_keys = rate_wattage.select(match_key("bill_rate").alias("rate_key"))
    reference_dfs = [
        _explode_references(connections, pair=True, equipment=True),
        _explode_references(history, pair=False, rate=True),
        _explode_references(equipment_keys, equipment=False),
        _explode_references(rate_keys, rate=False),
    ]
    key_counts = (
        union_all(reference_dfs)
        .groupBy("reference", *_REFERENCE_KEYS)
        .agg(
            F.count("*").alias("source_rows"), F.count_if("is_first").alias("in_first")
        )
    )
    problems = [
        F.when(
            F.col("reference") == reference,
            F.when(F.col("in_first") > 0, first).otherwise(second),
        )
        for reference, (_, first, second) in _REFERENCES.items()
    ]
    orphans = key_counts.filter("in_first IN (0, source_rows)")
    return orphans.select(
        F.coalesce(*problems).alias("problem"), *_REFERENCE_KEYS, "source_rows"
    )


def status_date_conflicts(
    connections: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row for each conflict between a connection's status and its dates, as of the given date."""
    start = recorded_day("connection_date")
    end = recorded_day("disconnection_date")
    conflicts = {
        "active_but_ended": rules.is_active() & (end <= as_of),
        "active_but_future": rules.is_active() & (start > as_of),
        "disconnected_without_date": (match_key("connection_status") == "disconnected")
        & end.isNull(),
        "ends_before_start": end < start,
    }
    return _explode_violations(connections, "conflict", conflicts).select(
        "location_id",
        "equipment_id",
        "connection_status",
        cast_date("connection_date").alias("connection_date"),
        cast_date("disconnection_date").alias("disconnection_date"),
        "conflict",
    )


def find_overlapping_service_periods(connections: DataFrame) -> DataFrame:
    """Find distinct service periods that overlap others for the same equipment, with the overlap count.

    A period overlaps those that start before it ends, minus those that have ended by the time it starts. Both are
    cumulative counts by equipment and day, so a skewed placeholder id costs no more than its own rows, and the
    window processes at most one row per day for it.
    """
    effective_end = F.coalesce("end_day", F.lit(date.max) + 1)
    periods = (
        build_service_periods(connections)
        .filter(
            F.col("location_key").isNotNull() & (F.col("start_day") < effective_end)
        )
        .select(*PAIR_KEY_COLUMNS, "start_day", "end_day")
        .distinct()
    )
    events = periods.select(
        "equipment_key",
        F.stack(
            F.lit(2), F.col("start_day"), F.lit(True), effective_end, F.lit(False)
        ).alias("day", "is_start"),
    )
    running_window = (
        Window.partitionBy("equipment_key")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    daily_counts = (
        events.groupBy("equipment_key", "day")
        .agg(
            F.count_if("is_start").alias("starts"),
            F.count_if(~F.col("is_start")).alias("ends"),
        )
        .withColumns(
            {
                "started_before": F.sum("starts").over(running_window)
                - F.col("starts"),
                "ended_by": F.sum("ends").over(running_window),
            }
        )
    )
    join_keys = ["equipment_key", "day"]
    # Every period starts before its own end, so a count of 1 means there is no overlap.
    at_ends = daily_counts.filter(
        (F.col("ends") > 0) & (F.col("started_before") > 1)
    ).select(*join_keys, "started_before")
    at_starts = daily_counts.filter(
        (F.col("starts") > 0) & (F.col("ended_by") > 0)
    ).select(*join_keys, "ended_by")
    with_counts = splittable_join(
        periods.withColumn("day", effective_end), at_ends, join_keys
    )
    with_counts = splittable_join(
        with_counts.withColumn("day", F.col("start_day")), at_starts, join_keys, "left"
    )
    overlap_count = F.col("started_before") - F.zeroifnull("ended_by") - 1
    return with_counts.select(
        *periods.columns, overlap_count.alias("overlap_count")
    ).filter(F.col("overlap_count") > 0)


def shared_equipment_groups(connections: DataFrame) -> DataFrame:
    """Assign each location to its connected component, where shared or moved equipment links locations.

    Each of an equipment's locations gets one edge, to that equipment's minimum location key. This gives the same
    components as linking all pairs of locations, with at most one edge per input row.
    """
    pairs = with_pair_keys(connections).select(PAIR_KEY_COLUMNS).dropna()
    by_equipment = pairs.groupBy("equipment_key")
    min_locations = materialize(
        by_equipment.agg(
            F.min("location_key").alias("b"), collect_salts("location_key")
        )
    )
    edges = salted_join(
        pairs, min_locations, ["equipment_key"], "location_key"
    ).selectExpr("location_key AS a", "b")
    equipment_counts = min_locations.groupBy(F.col("b").alias("node")).count()
    components = connected_components(edges)
    group_stats = (
        splittable_join(components, equipment_counts, ["node"], "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("group_key"),
            F.count("*").alias("group_locations"),
            F.sum("count").alias("group_equipment"),
            collect_salts("node"),
        )
    )
    with_stats = salted_join(components, group_stats, ["component"], "node")
    return with_stats.drop("component").withColumnRenamed("node", "location_key")

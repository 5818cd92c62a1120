"""Streaming jobs for billing rate history and the change log, whose rows may be late, out of order or duplicated."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duskwatt.changes.connections import CHANGE_ORDER, has_both_ids, is_delete
from duskwatt.functions.columns import truncate_to_integer
from duskwatt.functions.dates import cast_date
from duskwatt.operators.conform import conform_rate_history, filter_prefix
from duskwatt.operators.ordering import max_row_per_key
from duskwatt.operators.rates import (
    PAIR_KEY_COLUMNS,
    active_pairs,
    filter_active,
    latest_rate,
    with_pair_keys,
)
from duskwatt.rules import DEFAULT_RULES, Rules
from duskwatt.sources.scratch import materialize
from duskwatt.sources.warehouse import Warehouse
from duskwatt.streaming.runner import StreamJob, upsert_aggregate, upsert_best_per_key

# The monthly run starts at this UTC hour on the first of the month.
RUN_HOUR = 6


def track_current_rates(
    warehouse: Warehouse,
    rate_history: DataFrame,
    connections: DataFrame,
    rules: Rules = DEFAULT_RULES,
    buckets: int | None = None,
) -> StreamJob:
    """Maintain the latest rate history row for all equipment that is active in the staged, static `connections`."""
    history = with_pair_keys(
        conform_rate_history(filter_prefix(rate_history, rules)), rules
    )
    pairs = materialize(active_pairs(filter_active(connections, rules)))

    def get_latest_active_rates(batch: DataFrame) -> DataFrame:
        return latest_rate(batch, per=PAIR_KEY_COLUMNS).join(
            pairs, PAIR_KEY_COLUMNS, "semi"
        )

    rates = history.select(*PAIR_KEY_COLUMNS, "connect_seq", "rate1")
    keys = ["equipment_key"]
    return upsert_best_per_key(
        warehouse,
        "current_rates",
        rates,
        keys,
        latest_rate,
        get_latest_active_rates,
        buckets,
    )


def track_connection_state(
    warehouse: Warehouse,
    changes: DataFrame,
    rules: Rules = DEFAULT_RULES,
    buckets: int | None = None,
) -> StreamJob:
    """Maintain the latest change per lighting connection, with a state of `active`, `inactive` or `deleted`."""
    state = (
        F.when(is_delete(), "deleted")
        .when(rules.is_active(), "active")
        .otherwise("inactive")
    )
    events = with_pair_keys(
        filter_prefix(changes, rules).filter(has_both_ids()), rules
    ).select(
        *PAIR_KEY_COLUMNS,
        *CHANGE_ORDER,
        state.alias("state"),
        truncate_to_integer("consumption").alias("fixed_mult"),
    )

    def get_latest_changes(df: DataFrame) -> DataFrame:
        return max_row_per_key(
            df, PAIR_KEY_COLUMNS, CHANGE_ORDER, ["state", "fixed_mult"]
        )

    return upsert_best_per_key(
        warehouse,
        "connection_state",
        events,
        PAIR_KEY_COLUMNS,
        get_latest_changes,
        buckets=buckets,
    )


def _next_run_time(timestamp_col: str) -> Column:
    """Return the start time of the first monthly run at or after `timestamp_col`."""
    run_time = F.make_timestamp_ntz(
        F.year(timestamp_col), F.month(timestamp_col), *map(F.lit, (1, RUN_HOUR, 0, 0))
    )
    return F.when(F.col(timestamp_col) <= run_time, run_time).otherwise(
        run_time + F.expr("INTERVAL 1 MONTH")
    )


def track_daily_changes(
    warehouse: Warehouse,
    changes: DataFrame,
    late_after_hours: int = 24,
    rules: Rules = DEFAULT_RULES,
    buckets: int | None = None,
) -> StreamJob:
    """Maintain deduplicated change counts by event date and type: total, posted late, and missed by a monthly run."""
    events = filter_prefix(changes, rules).select(
        "change_id",
        cast_date("changed_at").alias("change_day"),
        "change_type",
        F.expr(f"posted_at > changed_at + INTERVAL {late_after_hours:d} HOURS").alias(
            "is_late"
        ),
        (_next_run_time("changed_at") < F.col("posted_at")).alias("missed_run"),
    )
    group_keys = ["change_day", "change_type"]
    counts = (
        events.dropDuplicates(["change_id"])
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("changes"),
            F.count_if("is_late").alias("late_changes"),
            F.count_if("missed_run").alias("missed_run"),
        )
    )
    return upsert_aggregate(
        warehouse, "daily_changes", counts, group_keys, buckets=buckets
    )


def track_change_bursts(
    warehouse: Warehouse,
    changes: DataFrame,
    gap_minutes: int = 30,
    rules: Rules = DEFAULT_RULES,
    by_day: bool = True,
) -> StreamJob:
    """Sessionize each location's changes into bursts separated by gaps of more than `gap_minutes`.

    The table stores one aggregate per location and slot, a tumbling window of `gap_minutes`. Changes within a
    slot always belong to one burst, a late change updates only its own slot, and even the busiest location has
    at most one row per slot. `by_day` partitions the table by day so that a batch rewrites only the affected
    days, which suits a live log but not a backfill. Adjacent slots are merged into bursts on read.
    """
    events = (
        filter_prefix(changes, rules)
        .filter(has_both_ids())
        .select(
            "change_id",
            rules.key("location_id").alias("location_key"),
            "changed_at",
            is_delete().alias("is_delete"),
        )
    )
    slots = (
        events.dropDuplicates(["change_id"])
        .groupBy("location_key", F.window("changed_at", f"{gap_minutes:d} minutes"))
        .agg(
            F.min("changed_at").alias("first_at"),
            F.max("changed_at").alias("last_at"),
            F.count("*").alias("changes"),
            F.count_if("is_delete").alias("deletes"),
        )
        .withColumn("slot", F.col("window.start"))
        .drop("window")
    )
    partition_expr = F.unix_date(cast_date("slot")) if by_day else None
    job = upsert_aggregate(
        warehouse, "change_slots", slots, ["location_key", "slot"], part=partition_expr
    )
    return replace(job, read=lambda: _merge_slots_into_bursts(job.read(), gap_minutes))


def _merge_slots_into_bursts(slots: DataFrame, gap_minutes: int) -> DataFrame:
    location_window = Window.partitionBy("location_key").orderBy("slot")
    burst_cutoff = F.lag("last_at").over(location_window) + F.expr(
        f"INTERVAL {gap_minutes:d} MINUTES"
    )
    return (
        slots.withColumn("after_pause", F.col("first_at") > burst_cutoff)
        .withColumn("burst", F.count_if("after_pause").over(location_window))
        .groupBy("location_key", "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("changes").alias("changes"),
            F.sum("deletes").alias("deletes"),
        )
        .drop("burst")
    )

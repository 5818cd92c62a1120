"""Audits for connections whose estimate is missing or based on a questionable rate.

All of these read staged tables, so ids and codes are truncated exactly as they are for the estimate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskwatt.operators.estimates import estimate_rentals, lookup_wattage
from duskwatt.operators.joins import splittable_join, union_all
from duskwatt.operators.ordering import max_row_per_key
from duskwatt.operators.rates import (
    PAIR_KEY_COLUMNS,
    current_rates,
    filter_active,
    join_current_rate,
    join_equipment_class,
    own_rates,
    with_pair_keys,
)
from duskwatt.plans.model import LightingModel
from duskwatt.sources.scratch import materialize


def _active_and_own_rates(model: LightingModel) -> tuple[DataFrame, DataFrame]:
    active = filter_active(model.staged("connections"), model.rules)
    return active, own_rates(active, model.staged("rate_history"), model.rules)


def estimate_gaps(model: LightingModel, month: int) -> DataFrame:
    """Find rental rows with no estimate, labeling each with the first missing input to the kWh calculation."""
    active, pair_rates = _active_and_own_rates(model)
    with_rate = join_current_rate(
        active, current_rates(pair_rates), ["rate1", "no_history"]
    )
    with_wattage = lookup_wattage(
        with_rate, model.staged("rate_wattage"), model.rules, ("bill_rate", "wattage")
    )
    gaps = estimate_rentals(with_wattage, model.darkness(month)).filter(
        F.col("est_kwh").isNull()
    )
    reason = (
        F.when(F.col("no_history"), "no_history")
        .when(F.col("rate1").isNull(), "no_rate")
        .when(F.col("bill_rate").isNull(), "unknown_rate")
        .when(F.col("wattage").isNull(), "no_wattage")
        .otherwise("no_count")
    )
    # Duplicate equipment rows fan out the estimate, so the gaps fan out in the same way.
    with_equipment = join_equipment_class(gaps, model.staged("equipment"), model.rules)
    return with_equipment.select(
        "location_id", "equipment_id", "rate1", reason.alias("reason")
    )


def ambiguous_rates(model: LightingModel) -> DataFrame:
    """Find equipment whose latest history rows tie with different rates, with the wattage range of those rates.

    A row can only have its equipment's maximum sequence if it has its pair's, so other rows are filtered out first.
    """
    rules = model.rules
    sequence_keys = ["equipment_key", "connect_seq"]
    history = with_pair_keys(model.staged("rate_history"), rules)
    history_and_active = union_all(
        [
            history.select(*PAIR_KEY_COLUMNS, "connect_seq"),
            filter_active(model.staged("connections"), rules).selectExpr(
                *PAIR_KEY_COLUMNS, "true AS is_active"
            ),
        ]
    )
    max_sequences = history_and_active.groupBy(*PAIR_KEY_COLUMNS).agg(
        F.max("connect_seq").alias("connect_seq"), F.max("is_active").alias("is_active")
    )
    rate_counts = (
        splittable_join(
            history,
            max_sequences.filter("is_active"),
            [*PAIR_KEY_COLUMNS, "connect_seq"],
            "semi",
        )
        .groupBy(*sequence_keys, rules.key("rate1").alias("rate_key"))
        .count()
    )
    wattage_ranges = (
        model.staged("rate_wattage")
        .groupBy(rules.key("bill_rate").alias("rate_key"))
        .agg(
            F.min("wattage").alias("min_wattage"), F.max("wattage").alias("max_wattage")
        )
    )
    ties = (
        splittable_join(rate_counts, wattage_ranges, ["rate_key"], "left")
        .groupBy(*sequence_keys)
        .agg(
            F.sum("count").alias("tied_rows"),
            F.count("*").alias("rate_count"),
            F.min("min_wattage").alias("min_wattage"),
            F.max("max_wattage").alias("max_wattage"),
        )
    )
    return max_row_per_key(
        ties, ["equipment_key"], ["connect_seq"], ties.columns[2:]
    ).filter("rate_count > 1")


def borrowed_rates(model: LightingModel) -> DataFrame:
    """Find active pairs whose applied rate comes from another location and differs from their own history's rate."""
    pair_rates = materialize(
        _active_and_own_rates(model)[1].filter("location_key IS NOT NULL")
    )
    rate_key = model.rules.key("rate1")
    applied_columns = [
        rate_key.alias("applied_rate"),
        F.col("location_key").alias("source_location"),
    ]
    joined = join_current_rate(
        pair_rates.select(*PAIR_KEY_COLUMNS, rate_key.alias("own_rate")),
        current_rates(pair_rates),
        applied_columns,
    )
    return joined.filter("NOT own_rate <=> applied_rate")

"""Identify active rental connections and resolve their current billing rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskwatt.functions.columns import ColumnOrName
from duskwatt.operators.joins import (
    SALTS,
    salted_join,
    collect_salts,
    splittable_join,
    union_all,
)
from duskwatt.operators.ordering import min_row_per_key, with_row_number
from duskwatt.rules import DEFAULT_RULES, Rules

PAIR_KEY_COLUMNS = ["location_key", "equipment_key"]

CONNECTION_INFO = [
    "location_id",
    "equipment_id",
    "connection_date",
    "disconnection_date",
    "fixed_mult",
    "rate1",
    "equip_class",
]


def with_pair_keys(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the normalized join keys `location_key` and `equipment_key`."""
    return df.withColumns(
        {
            "location_key": rules.key("location_id"),
            "equipment_key": rules.key("equipment_id"),
        }
    )


def filter_active(connections: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter to active connections and add their join keys."""
    return with_pair_keys(connections.filter(rules.is_active()), rules)


def active_pairs(active_df: DataFrame) -> DataFrame:
    """Return distinct active (location, equipment) key pairs, excluding null locations since they cannot match."""
    return (
        active_df.filter("location_id IS NOT NULL").select(PAIR_KEY_COLUMNS).distinct()
    )


def scope_rate_history(
    history: DataFrame, key_pairs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add join keys to the rate history and keep rows that match the key pairs from `active_pairs`.

    Apply this before selecting the latest row, so a higher sequence number at a former location is not chosen.
    """
    return splittable_join(
        with_pair_keys(history, rules), key_pairs, PAIR_KEY_COLUMNS, "semi"
    )


def latest_first_order() -> list[ColumnOrName]:
    """Return the rate history sort order: sequence descending, then location and rate code ascending, nulls last.

    Billing allows duplicate sequence numbers, so location and rate code act as deterministic tiebreakers.
    """
    return [
        F.isnull("connect_seq"),
        F.bitwise_not("connect_seq"),
        "location_key",
        F.isnull("rate1"),
        "rate1",
    ]


def rank_rate_history(scoped_history: DataFrame) -> DataFrame:
    """Add `recency`, a row number per equipment key where 1 is the latest history row."""
    return with_row_number(
        scoped_history, ["equipment_key"], latest_first_order(), "recency"
    )


def latest_rate(
    history: DataFrame, per: Sequence[str] = ("equipment_key",)
) -> DataFrame:
    """Return the join keys, `rate1` and `connect_seq` of the latest history row, by default per equipment key.

    A null rate code on the latest row is preserved, with no fallback to older rows.
    """
    return min_row_per_key(history, per, latest_first_order(), carry=["connect_seq"])


def own_rates(
    active_df: DataFrame, history: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest `rate1` and `connect_seq` per active key pair, flagging unmatched pairs with `no_history`.

    Each active connection is unioned in as a placeholder row that sorts after any real history row. A single
    aggregation then handles both scoping and ranking, reducing the history to one row per pair before the shuffle.
    """
    keyed_history = with_pair_keys(history.filter("location_id IS NOT NULL"), rules)
    flagged_history = keyed_history.selectExpr(
        *PAIR_KEY_COLUMNS, "connect_seq", "rate1", "false AS no_history"
    )
    combined_df = union_all(
        [flagged_history, active_df.selectExpr(*PAIR_KEY_COLUMNS, "true AS no_history")]
    )
    is_active = F.bool_or("no_history").alias("is_active")
    latest_df = min_row_per_key(
        combined_df,
        PAIR_KEY_COLUMNS,
        ["no_history", *latest_first_order()],
        ["connect_seq"],
        also=[is_active],
    )
    return latest_df.filter("is_active").drop("is_active")


def current_rates(pair_rates: DataFrame) -> DataFrame:
    """Reduce the output of `own_rates` to the latest rate per equipment key, with salts for `join_current_rate`."""
    return min_row_per_key(
        pair_rates,
        ["equipment_key"],
        ["no_history", *latest_first_order()],
        also=[collect_salts("location_key")],
    )


def join_current_rate(
    active_df: DataFrame,
    equipment_rates: DataFrame,
    columns: Sequence[ColumnOrName] = ("rate1",),
) -> DataFrame:
    """Left join `columns` from `current_rates` by equipment key, so equipment has the same rate at every location.

    The join is salted by location to handle skew from catch-all equipment tags.
    """
    lookup_df = equipment_rates.select("equipment_key", SALTS, *columns)
    return salted_join(active_df, lookup_df, ["equipment_key"], "location_key", "left")


def _classes(equipment: DataFrame, rules: Rules) -> DataFrame:
    return equipment.select(
        rules.key("equipment_id").alias("equipment_key"), "equip_class"
    )


def join_equipment_class(
    active_df: DataFrame, equipment: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Left join `equip_class`. Unmatched equipment gets null, and duplicate equipment yields one row per match."""
    return splittable_join(
        active_df, _classes(equipment, rules), ["equipment_key"], "left"
    )


def connection_info(
    connections: DataFrame,
    equipment: DataFrame,
    history: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return active connections with their current rate and equipment class.

    Rate and class are joined at the equipment grain first, so the connections only need to be joined once.
    """
    active_df = filter_active(connections, rules)
    equipment_rates = current_rates(own_rates(active_df, history, rules)).join(
        _classes(equipment, rules), "equipment_key", "left"
    )
    return join_current_rate(
        active_df, equipment_rates, ["rate1", "equip_class"]
    ).select(CONNECTION_INFO)

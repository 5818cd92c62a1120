"""Loading, merging and comparing inventory exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskwatt.functions.columns import total
from duskwatt.functions.text import account_number, nonblank_key
from duskwatt.operators.estimates import estimate_street_lights, filter_subtype
from duskwatt.operators.inventory import LIGHT_ID
from duskwatt.operators.joins import splittable_join
from duskwatt.operators.ordering import max_row_per_key
from duskwatt.rules import DEFAULT_RULES, Rules
from duskwatt.schemas import INVENTORY, INVENTORY_WIDTHS
from duskwatt.session import run_concurrently
from duskwatt.sources.export_lines import (
    ACCEPTED,
    ACCEPTED_ROWS,
    QUARANTINED_LINES,
    REJECTED,
    validate_lines,
)
from duskwatt.sources.scratch import materialize
from duskwatt.sources.warehouse import (
    LIVE,
    QUARANTINE,
    RAW,
    Table,
    Warehouse,
    recreate_by_value,
)

EXPORT_TABLE = "light_export"
INVENTORY_TABLE = "light_inventory"

_VALUE_COLUMNS = [name for name in INVENTORY.names if name != LIGHT_ID]
_SIDES = ("prior", "current")


def ingest_export(warehouse: Warehouse, lines_df: DataFrame) -> Table:
    """Overwrite `raw.light_export` with the valid, typed rows and `quarantine.light_export` with the invalid lines."""
    accepted_table = warehouse.table(RAW, EXPORT_TABLE)
    targets = {
        ACCEPTED: (accepted_table, ACCEPTED_ROWS),
        REJECTED: (warehouse.table(QUARANTINE, EXPORT_TABLE), QUARANTINED_LINES),
    }
    recreate_by_value(validate_lines(lines_df), "verdict", targets)
    return accepted_table


def initialize_inventory(warehouse: Warehouse, inventory_df: DataFrame) -> Table:
    """Store one row per light id. Rows with a null or duplicate id go to `quarantine.light_inventory_start`."""
    table, inventory_df = warehouse.table(LIVE, INVENTORY_TABLE), inventory_df.select(
        INVENTORY.names
    )
    # Shuffle only the ids to find the few invalid ones, which avoids shuffling the wide rows.
    invalid_ids_df = materialize(
        inventory_df.groupBy(LIGHT_ID)
        .count()
        .filter(f"count > 1 OR {LIGHT_ID} IS NULL")
        .drop("count")
    )
    valid_df, invalid_df = (
        splittable_join(inventory_df, invalid_ids_df, [LIGHT_ID], how, nulls_match=True)
        for how in ("anti", "semi")
    )
    valid_df = valid_df.withColumn("outcome", F.lit("inserted"))
    quarantine_table = warehouse.table(QUARANTINE, f"{INVENTORY_TABLE}_start")
    run_concurrently(
        warehouse.spark,
        lambda: table.recreate(valid_df),
        lambda: quarantine_table.recreate(invalid_df),
    )
    return table


def merge_inventory(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the stored inventory with the export rows upserted, and an `outcome` for each light.

    Incoming rows are deduplicated by id, keeping the last line, which overwrites all stored values even with
    nulls. CSV cannot distinguish an empty string from null, so that difference alone is not an update.
    """

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(LIGHT_ID, F.struct(*_VALUE_COLUMNS).alias(alias))

    def empty_to_null_sql(side: str) -> str:
        values = (
            (
                f"nullif({side}.{name}, '')"
                if name in INVENTORY_WIDTHS
                else f"{side}.{name}"
            )
            for name in _VALUE_COLUMNS
        )
        return f"struct({', '.join(values)})"

    latest_df = max_row_per_key(
        incoming_df.filter(F.col(LIGHT_ID).isNotNull()),
        [LIGHT_ID],
        ["line_id"],
        _VALUE_COLUMNS,
    )
    outcome = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "kept")
        .when(
            F.expr(f"{empty_to_null_sql('old')} = {empty_to_null_sql('new')}"),
            "unchanged",
        )
        .otherwise("updated")
    )
    return (
        pack_values(stored_df, "old")
        .join(pack_values(latest_df, "new"), LIGHT_ID, "full")
        .select(
            LIGHT_ID, F.coalesce("new", "old").alias("merged"), outcome.alias("outcome")
        )
        .select(LIGHT_ID, "merged.*", "outcome")
    )


def upsert_inventory(warehouse: Warehouse, incoming_df: DataFrame) -> Table:
    """Upsert accepted export rows into the stored inventory. Rows with a null id are quarantined."""
    table, quarantine_table = (
        warehouse.table(layer, INVENTORY_TABLE) for layer in (LIVE, QUARANTINE)
    )
    run_concurrently(
        warehouse.spark,
        lambda: table.replace_rows(merge_inventory(table.read(), incoming_df)),
        lambda: quarantine_table.recreate(incoming_df.filter(F.col(LIGHT_ID).isNull())),
    )
    return table


def _union_exports(prior_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Union both exports with a `side` column. Comparing them by aggregation avoids join fan-out on duplicate keys."""
    return prior_df.withColumn("side", F.lit("prior")).unionByName(
        current_df.withColumn("side", F.lit("current"))
    )


def _value_for_side(side: str, value: Column) -> Column:
    return F.when(F.col("side") == side, value)


def _min_max_per_side(value: Column) -> list[Column]:
    """Return aggregates `<side>` (min) and `<side>_last` (max), which are equal if a side has one distinct value."""
    return [
        aggregate(_value_for_side(side, value)).alias(side + suffix)
        for side in _SIDES
        for aggregate, suffix in ((F.min, ""), (F.max, "_last"))
    ]


def export_diff(prior_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return added, removed and changed lights, with the columns that changed. Values are compared exactly.

    An id with conflicting rows within one export is marked `ambiguous`.
    """
    versions_df = (
        _union_exports(prior_df, current_df)
        .filter(F.col(LIGHT_ID).isNotNull())
        .groupBy(LIGHT_ID)
        .agg(*_min_max_per_side(F.struct(*_VALUE_COLUMNS)))
    )
    change_kind = (
        F.when(
            F.expr("NOT (prior <=> prior_last AND current <=> current_last)"),
            "ambiguous",
        )
        .when(F.col("prior").isNull(), "added")
        .when(F.col("current").isNull(), "removed")
        .when(F.col("prior") != F.col("current"), "changed")
    )
    changed_columns = F.concat_ws(
        ",",
        *(
            F.expr(f"if(prior.{name} <=> current.{name}, NULL, '{name}')")
            for name in _VALUE_COLUMNS
        ),
    )
    return (
        versions_df.withColumn("change_kind", change_kind)
        .filter(F.col("change_kind").isNotNull())
        .select(
            LIGHT_ID,
            "change_kind",
            F.when(F.col("change_kind") == "changed", changed_columns).alias(
                "changed_columns"
            ),
        )
    )


def account_drift(
    prior_df: DataFrame, current_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return account changes and their causes for poles with exactly one street-light account in each export."""
    account = F.struct(
        account_number().alias("account"),
        F.ifnull("tag_number", F.lit("")).alias("tag"),
        F.col(LIGHT_ID).alias("id"),
    )
    poles_df = (
        filter_subtype(_union_exports(prior_df, current_df), rules)
        .withColumn("pole_key", nonblank_key("pole"))
        .filter(F.col("pole_key").isNotNull())
        .groupBy("pole_key")
        .agg(*_min_max_per_side(account))
        .filter(
            "prior.account = prior_last.account AND current.account = current_last.account"
        )
    )
    cause = (
        F.when(F.expr("prior.tag = current.tag"), "renumbered")
        .when(F.expr("prior.id <=> current.id"), "retagged")
        .otherwise("both")
    )
    return poles_df.filter("prior.account != current.account").select(
        "pole_key",
        *(F.col(f"{side}.account").alias(f"{side}_account") for side in _SIDES),
        cause.alias("cause"),
    )


def kwh_bridge(
    prior_df: DataFrame,
    current_df: DataFrame,
    one_month: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Break down each circuit's kWh change into added, removed and rerated lights."""
    lights_df = estimate_street_lights(
        filter_subtype(_union_exports(prior_df, current_df), rules), one_month, rules
    )
    # A side's sum is null exactly when the light is not on the circuit in that export.
    per_light_df = lights_df.groupBy(
        nonblank_key("circuit").alias("circuit_key"), LIGHT_ID
    ).agg(
        *(
            F.sum(_value_for_side(side, F.zeroifnull("est_kwh"))).alias(side)
            for side in _SIDES
        )
    )
    prior_kwh, current_kwh = map(F.col, _SIDES)
    return per_light_df.groupBy("circuit_key").agg(
        total(prior_kwh).alias("prior_kwh"),
        total(F.when(prior_kwh.isNull(), current_kwh)).alias("gained_kwh"),
        total(F.when(current_kwh.isNull(), prior_kwh)).alias("lost_kwh"),
        total(current_kwh - prior_kwh).alias("rerated_kwh"),
        total(current_kwh).alias("current_kwh"),
    )

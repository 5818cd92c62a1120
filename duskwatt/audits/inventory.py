"""Completeness and plausibility checks for the map inventory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField

from duskwatt.functions.columns import total
from duskwatt.functions.energy import guarded_fallback
from duskwatt.functions.text import nonblank_key, match_key, trimmed_length
from duskwatt.operators.estimates import estimate_street_lights, lookup_wattage
from duskwatt.operators.joins import splittable_join, union_all
from duskwatt.operators.ordering import lower_median
from duskwatt.plans.model import LightingModel
from duskwatt.schemas import INVENTORY
from duskwatt.sources.tables import create_local_dataframe


def estimate_basis(model: LightingModel, month: int) -> DataFrame:
    """Aggregate street light counts and energy by substation, power draw status and estimate basis."""
    power_draw = F.col("kwh_hr")
    draw_state = (
        F.when(model.rules.is_measured(), "valid")
        .when(power_draw.isNull() | (power_draw == 0), "unmeasured")
        .when(F.isnan(power_draw) | (power_draw < 0), "invalid")
        .otherwise("miskeyed")
    )
    basis = guarded_fallback(
        F.lit("measured"), F.lit("nameplate"), model.rules
    ).otherwise("none")
    return (
        estimate_street_lights(model.street_lights, model.darkness(month), model.rules)
        .groupBy(
            match_key("substation").alias("substation_key"),
            draw_state.alias("draw_state"),
            basis.alias("basis"),
        )
        .agg(F.count("*").alias("lights"), total("est_kwh").alias("total_kwh"))
    )


def _typed_cell_sql(field: StructField) -> str:
    """Build the `stack` arguments for a field: its name, and its value in one of three typed columns.

    Using typed columns avoids casting numbers to strings.
    """
    string_sql = "string(NULL)"
    bigint_sql = "bigint(NULL)"
    double_sql = "double(NULL)"
    if isinstance(field.dataType, StringType):
        string_sql = field.name
    elif isinstance(field.dataType, DoubleType):
        double_sql = field.name
    else:
        bigint_sql = f"bigint({f'unix_date({field.name})' if isinstance(field.dataType, DateType) else field.name})"
    return f"'{field.name}', {string_sql}, {bigint_sql}, {double_sql}"


def column_profile(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column of each export: row, null, blank and exact distinct counts, and maximum string length."""
    stack_sql = f"stack({len(INVENTORY)}, {', '.join(map(_typed_cell_sql, INVENTORY))}) AS (column_name, text, whole, real)"
    unpivoted = union_all(
        df.select(F.lit(name).alias("export_name"), F.expr(stack_sql))
        for name, df in exports.items()
    )
    value_counts = unpivoted.groupBy(unpivoted.columns).count()
    # Add a zero-count row per column so that empty exports still appear in the report.
    zero_counts = create_local_dataframe(
        unpivoted.sparkSession,
        [(name, column, 0) for name in exports for column in INVENTORY.names],
        "export_name string, column_name string, count long",
    )
    is_null = F.col("text").isNull() & F.col("whole").isNull() & F.col("real").isNull()
    return (
        union_all([value_counts, zero_counts])
        .groupBy("export_name", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            total(F.when(is_null, F.col("count"))).alias("null_count"),
            total(F.when(trimmed_length("text") == 0, F.col("count"))).alias(
                "blank_count"
            ),
            F.count_if(~is_null).alias("distinct_count"),
            F.max(F.length("text")).alias("max_length"),
        )
    )


def rental_reconciliation(
    model: LightingModel, rental_subtype: str = "Rental Light"
) -> DataFrame:
    """Reconcile billed and mapped rental light counts by nominal wattage. Unknown wattages form one group."""
    with_wattage = lookup_wattage(
        model.connection_info,
        model.staged("rate_wattage"),
        model.rules,
        ("nominal_wattage",),
    )
    billed = with_wattage.select(
        F.col("nominal_wattage").alias("watts"), F.col("fixed_mult").alias("billed")
    )
    rental_lights = model.staged("street_lights").filter(
        match_key("subtype_cd") == match_key(F.lit(rental_subtype))
    )
    mapped = rental_lights.select(
        F.col("wattage").alias("watts"), F.lit(1).alias("mapped")
    )
    return (
        union_all([billed, mapped])
        .groupBy(F.when(F.col("watts") > 0, F.col("watts")).alias("lamp_watts"))
        .agg(
            total("billed").alias("billed_lights"),
            F.count("mapped").alias("mapped_lights"),
        )
        .withColumn("difference", F.col("billed_lights") - F.col("mapped_lights"))
    )


def wattage_outliers(inventory: DataFrame, factor: int = 2) -> DataFrame:
    """Find lights whose wattage is more than `factor` times above or below the median for their make and model."""
    model_keys = ["manufacturer_key", "model_key"]
    lights = (
        inventory.filter(F.col("wattage") > 0)
        .select(
            "object_id_1",
            nonblank_key("manufacturer").alias(model_keys[0]),
            nonblank_key("model").alias(model_keys[1]),
            "wattage",
        )
        .dropna(subset=model_keys)
    )
    medians = lower_median(
        lights.groupBy(*model_keys, "wattage").count(), model_keys, "wattage"
    )
    medians = medians.withColumnsRenamed(
        {"wattage": "typical_wattage", "count": "peers"}
    )
    watts = F.col("wattage").cast("long")
    median = F.col("typical_wattage").cast("long")
    return splittable_join(lights, medians, model_keys).filter(
        (watts > median * factor) | (watts * factor < median)
    )

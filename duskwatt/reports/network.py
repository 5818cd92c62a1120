"""Street-light energy by feeder and substation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duskwatt.functions.columns import total
from duskwatt.functions.energy import draw_kw
from duskwatt.functions.text import match_key
from duskwatt.operators.estimates import estimate_street_lights
from duskwatt.operators.joins import cross_join_calendar
from duskwatt.rules import DEFAULT_RULES, Rules

FEEDER_KEYS = ["substation_key", "feeder_key"]
_TOTAL_COLUMNS = ("lights", "missing_kwh", "total_kwh")


def _with_feeder_keys(street_lights: DataFrame) -> DataFrame:
    return street_lights.withColumns(
        {"substation_key": match_key("substation"), "feeder_key": match_key("feeder")}
    )


def feeder_totals(
    street_lights: DataFrame, darkness_monthly: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate lights, missing estimates and kWh per feeder and month. `street_lights` may be a stream."""
    return (
        estimate_street_lights(
            _with_feeder_keys(street_lights), darkness_monthly, rules
        )
        .groupBy(*FEEDER_KEYS, "month_num")
        .agg(
            F.count("*").alias("lights"),
            F.count_if(F.col("est_kwh").isNull()).alias("missing_kwh"),
            total("est_kwh").alias("total_kwh"),
        )
    )


def with_subtotals(per_feeder: DataFrame) -> DataFrame:
    """Add substation and system subtotals to `feeder_totals`. `grain` distinguishes them from null feeders."""
    grain = F.elt(
        F.bit_count(F.grouping_id()) + 1,
        F.lit("feeder"),
        F.lit("substation"),
        F.lit("system"),
    )
    grouping_sets = [
        ["month_num", *FEEDER_KEYS],
        ["month_num", FEEDER_KEYS[0]],
        ["month_num"],
    ]
    return (
        per_feeder.groupingSets(grouping_sets, *FEEDER_KEYS, "month_num")
        .agg(
            grain.alias("grain"), *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
        )
        .select("grain", *FEEDER_KEYS, "month_num", *_TOTAL_COLUMNS)
    )


def top_lights(
    street_lights: DataFrame,
    darkness_monthly: DataFrame,
    top_n: int,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the `top_n` lights by annual kWh for each substation, breaking ties by smallest id.

    Spark applies the limit on `place` within each task before the shuffle, so no single partition has to
    receive all of a substation's lights.
    """
    lights = _with_feeder_keys(street_lights).dropna(
        subset=["object_id_1", "substation_key"]
    )
    annual = (
        estimate_street_lights(lights, darkness_monthly, rules)
        .groupBy("substation_key", "object_id_1")
        .agg(F.sum("est_kwh").alias("annual_kwh"))
        .filter(F.col("annual_kwh").isNotNull())
    )
    rank = F.row_number().over(
        Window.partitionBy("substation_key").orderBy(
            F.desc("annual_kwh"), "object_id_1"
        )
    )
    ranked = annual.select(
        "substation_key", rank.alias("place"), "object_id_1", "annual_kwh"
    )
    return ranked.filter(F.col("place") <= top_n)


def nightly_load(
    street_lights: DataFrame, darkness_daily: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each substation's lighting demand and unrounded energy for every night of the year."""
    demand = (
        _with_feeder_keys(street_lights)
        .groupBy("substation_key")
        .agg(total(draw_kw(rules)).alias("load_kw"))
    )
    return cross_join_calendar(demand, darkness_daily).select(
        "substation_key",
        "month_num",
        "day_num",
        "load_kw",
        (F.col("load_kw") * F.col("darkness_hours")).alias("night_kwh"),
    )

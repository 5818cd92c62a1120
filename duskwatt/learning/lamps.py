"""Imputation of missing lamp attributes, trained on the inventory rows where they are recorded.

Every fifth light, by id, is held out as the `test` split so that predictions can be evaluated from the output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskwatt.functions.columns import total, truncate_to_integer
from duskwatt.functions.energy import draw_kw, whole_kwh
from duskwatt.functions.text import nonblank_key, match_key
from duskwatt.learning.backoff import most_common, predict
from duskwatt.operators.estimates import expand_months, filter_subtype
from duskwatt.operators.inventory import LIGHT_ID, filter_identified_lights
from duskwatt.operators.joins import splittable_join
from duskwatt.operators.ordering import lower_median
from duskwatt.operators.staging import split_circuit
from duskwatt.rules import DEFAULT_RULES, Rules
from duskwatt.sources.scratch import materialize

_HOLDOUT_ONE_IN = 5


def _band(value: Column, width: float) -> Column:
    """Return the log-scale bin index in base `1 + width`, or null unless the value is positive and finite."""
    return F.floor(
        F.log(1 + width, F.when((value > 0) & (value < float("inf")), value))
    )


def _normalise_columns(*columns: str) -> list[Column]:
    return [nonblank_key(name).alias(name) for name in columns]


def _with_train_test_split(lights: DataFrame, target: Column) -> DataFrame:
    """Add `split_name` and a `label` column that holds the target for training rows only."""
    is_holdout = F.col(LIGHT_ID) % _HOLDOUT_ONE_IN == 0
    split = (
        F.when(target.isNull(), "missing").when(is_holdout, "test").otherwise("train")
    )
    return materialize(
        lights.withColumns({"split_name": split, "label": F.when(~is_holdout, target)})
    )


def impute_wattage(inventory: DataFrame) -> DataFrame:
    """Predict each identified light's wattage as the median for its model, backing off to lumens and type.

    The median is robust to the factor-of-ten data entry errors in the recorded wattages.
    """
    lights = filter_identified_lights(
        inventory,
        "wattage",
        *_normalise_columns("light_type", "manufacturer", "model"),
        _band(F.col("lumens"), 0.08).alias("glow"),
    )
    contexts = [
        ["manufacturer", "model"],
        ["model"],
        ["manufacturer", "light_type", "glow"],
        ["light_type", "glow"],
        ["glow"],
        ["manufacturer", "light_type"],
        ["light_type"],
    ]
    labelled = _with_train_test_split(
        lights, F.when(F.col("wattage") > 0, F.col("wattage"))
    )
    return predict(labelled, "label", contexts, lower_median).select(
        LIGHT_ID,
        "split_name",
        "wattage",
        F.col("prediction").cast("double").alias("predicted_wattage"),
    )


def unestimated_energy(
    inventory: DataFrame, one_month: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count street lights with no estimate per substation, and sum their kWh using imputed wattage.

    Loss analysis records this energy as a loss. Lights without a unique id are counted but not imputed.
    """
    unestimated = split_circuit(filter_subtype(inventory, rules)).filter(
        draw_kw(rules).isNull()
    )
    imputed = (
        impute_wattage(inventory)
        .filter("split_name = 'missing'")
        .select(LIGHT_ID, "predicted_wattage")
    )
    lights = splittable_join(
        unestimated.select(LIGHT_ID, "substation"), imputed, [LIGHT_ID], "left"
    )
    return (
        expand_months(lights, one_month)
        .groupBy(rules.key("substation").alias("substation_key"))
        .agg(
            F.count("*").alias("unestimated_lights"),
            F.count("predicted_wattage").alias("imputed_lights"),
            total(whole_kwh(truncate_to_integer("predicted_wattage"), "ticks")).alias(
                "imputed_kwh"
            ),
        )
    )


def classify_type(inventory: DataFrame) -> DataFrame:
    """Predict each identified light's lamp type from its model, backing off to wattage, efficacy and age."""
    watts = F.when(F.col("wattage") > 0, F.col("wattage"))
    lights = filter_identified_lights(
        inventory,
        nonblank_key("light_type").alias("type_key"),
        *_normalise_columns("manufacturer", "model"),
        watts.alias("watts"),
        _band(F.col("lumens") / watts, 0.08).alias("efficacy"),
        F.floor(F.year("date_installed") / 6).alias("era"),
    )
    contexts = [
        ["model"],
        ["manufacturer", "watts", "efficacy"],
        ["watts", "efficacy"],
        ["efficacy"],
        ["manufacturer", "watts"],
        ["watts"],
        ["era"],
    ]
    return predict(
        _with_train_test_split(lights, F.col("type_key")),
        "label",
        contexts,
        most_common,
    ).select(
        LIGHT_ID, "split_name", "type_key", F.col("prediction").alias("predicted_type")
    )


def calibrate_draw(inventory: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fit a nameplate-to-measured power `factor` per lamp type and apply it to the load of unmeasured lights.

    The factor is a least-squares slope through the origin. A draw that is not between half and twice the
    nameplate is treated as a data entry error and excluded from both training and the unmeasured count.
    """
    draw, watts = F.col("kwh_hr"), F.col("wattage")
    nameplate_kw = watts / 1000
    is_measured = F.coalesce(rules.is_measured(), F.lit(False))
    is_training = is_measured & (watts / 2000 < draw) & (draw < watts / 500)
    factor = F.sum(F.when(is_training, nameplate_kw * draw)) / F.sum(
        F.when(is_training, nameplate_kw * nameplate_kw)
    )
    return (
        inventory.filter(watts > 0)
        .groupBy(match_key("light_type").alias("type_key"))
        .agg(
            F.count_if(is_training).alias("train_rows"),
            factor.alias("factor"),
            F.count_if(~is_measured).alias("unmeasured_rows"),
            (factor * total(F.when(~is_measured, watts)) / 1000).alias("calibrated_kw"),
        )
        .filter(F.col("train_rows") > 0)
    )

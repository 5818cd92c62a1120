"""Stratified sampling of lights for field audits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duskwatt.functions.columns import integer_divide
from duskwatt.functions.text import match_key
from duskwatt.operators.inventory import LIGHT_ID, filter_identified_lights
from duskwatt.operators.joins import splittable_join

_STRATUM = ["subtype_key", "type_key"]

# The top 14 bits of a light's hash determine its bucket (the `band` column).
_BAND_SHIFT = 50


def stratified_sample(
    inventory: DataFrame, rate_denominator: int = 50, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(n / `rate_denominator`) of the n lights per subtype and lamp type, with sampling weights.

    Lights are ranked by a hash of the seed and their id, and the lowest hashes are selected, so the sample is
    deterministic. Row counts per hash bucket locate the cutoff, so only the buckets up to it are sorted.
    """
    lights = filter_identified_lights(
        inventory,
        match_key("subtype_cd").alias(_STRATUM[0]),
        match_key("light_type").alias(_STRATUM[1]),
    )
    id_hash = F.xxhash64(F.lit(seed), LIGHT_ID)
    bucketed = lights.withColumn("band", F.shiftright(id_hash, _BAND_SHIFT))

    stratum_window = Window.partitionBy(*_STRATUM)
    candidate_buckets = (
        bucketed.groupBy(*_STRATUM, "band")
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn(
            "ahead",
            F.sum("count").over(stratum_window.orderBy("band")) - F.col("count"),
        )
        .withColumn(
            "quota",
            integer_divide(
                F.col("stratum_size") + (rate_denominator - 1), rate_denominator
            ),
        )
        .filter(F.col("ahead") < F.col("quota"))
    )
    rank = F.col("ahead") + F.row_number().over(
        Window.partitionBy(*_STRATUM, "band").orderBy(id_hash, LIGHT_ID)
    )
    return (
        splittable_join(
            bucketed, candidate_buckets, [*_STRATUM, "band"], nulls_match=True
        )
        .withColumn("place", rank)
        .filter(F.col("place") <= F.col("quota"))
        .select(
            LIGHT_ID,
            *_STRATUM,
            "stratum_size",
            (F.col("stratum_size") / F.col("quota")).alias("weight")
        )
    )

"""Aggregate street-light energy use on a latitude/longitude grid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskwatt.functions.columns import total
from duskwatt.functions.geo import has_position


def aggregate_load_by_cell(
    estimates_df: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Return the light count and kWh for each occupied grid cell, plus the total kWh of its 3x3 neighbourhood.

    `estimates_df` holds one month of street lights with coordinates and `est_kwh`. The grid does not wrap.
    """
    cells_df = (
        estimates_df.filter(has_position())
        .groupBy(
            F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("cell_row"),
            F.floor(F.col("longitude") * cells_per_degree)
            .cast("int")
            .alias("cell_col"),
        )
        .agg(F.count("*").alias("lights"), total("est_kwh").alias("kwh"))
    )
    offsets = F.array(*map(F.lit, (-1, 0, 1)))
    is_centre_cell = (F.col("north") == 0) & (F.col("east") == 0)
    return (
        cells_df.withColumn("north", F.explode(offsets))
        .withColumn("east", F.explode(offsets))
        .groupBy(
            F.expr("cell_row + north AS cell_row"),
            F.expr("cell_col + east AS cell_col"),
        )
        .agg(
            F.max(F.when(is_centre_cell, F.col("lights"))).alias("lights"),
            F.max(F.when(is_centre_cell, F.col("kwh"))).alias("total_kwh"),
            F.sum("kwh").alias("neighbourhood_kwh"),
        )
        .filter(F.col("lights").isNotNull())
    )

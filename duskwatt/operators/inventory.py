"""Inventory filters for lights with a unique ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskwatt.functions.columns import ColumnOrName
from duskwatt.functions.geo import has_position

LIGHT_ID = "object_id_1"


def filter_identified_lights(inventory: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the ID and `columns` of lights with a unique, non-null ID. All rows sharing an ID are dropped."""
    selected_df = inventory.filter(F.col(LIGHT_ID).isNotNull()).select(
        LIGHT_ID, *columns
    )
    # Only single-row groups are kept, so the non-determinism of `first` does not affect the result.
    agg_exprs = [F.first(name).alias(name) for name in selected_df.columns[1:]]
    counts_df = selected_df.groupBy(LIGHT_ID).agg(
        F.count(F.lit(1)).alias("_rows"), *agg_exprs
    )
    return counts_df.filter(F.col("_rows") == 1).drop("_rows")


def filter_geolocated_lights(inventory: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Like `filter_identified_lights`, but also require and return a valid `latitude` and `longitude`."""
    return filter_identified_lights(
        inventory, "latitude", "longitude", *columns
    ).filter(has_position())

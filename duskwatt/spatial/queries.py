"""Entry points that run the spatial analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from duskwatt.defaults import REPORT_MONTH
from duskwatt.operators.estimates import estimate_street_lights
from duskwatt.plans.model import LightingModel
from duskwatt.sources.tables import read_table
from duskwatt.spatial import almanac, neighbours
from duskwatt.spatial.grid import aggregate_load_by_cell
from duskwatt.spatial.proximity import POSITION
from duskwatt.spatial.zones import cluster_zones


def colocated_lights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of lights within 3 m, which may be duplicate records that are double-counted in estimates."""
    return neighbours.find_colocated_lights(
        read_table(spark, data_dir, "street_lights")
    )


def nearest_circuit_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a circuit for each light missing one, from the nearest light within 200 m that has one."""
    return neighbours.find_nearest_circuit(read_table(spark, data_dir, "street_lights"))


def lighting_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lights into runs with no gap over 50 m, showing which runs span multiple circuits."""
    return neighbours.find_connected_runs(read_table(spark, data_dir, "street_lights"))


def circuit_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing circuits along whole streets by propagating known circuits between neighbouring lights."""
    return neighbours.propagate_circuits(read_table(spark, data_dir, "street_lights"))


def lighting_load_grid(
    spark: SparkSession, data_dir: str, month: int = REPORT_MONTH
) -> DataFrame:
    """Aggregate a month's street-light energy on a 0.01-degree grid to identify load hotspots."""
    model = LightingModel.from_folder(spark, data_dir)
    return aggregate_load_by_cell(
        estimate_street_lights(model.street_lights, model.darkness(month))
    )


def maintenance_zones(spark: SparkSession, data_dir: str, count: int = 12) -> DataFrame:
    """Cluster all lights into compact zones for inspection and relamping crews."""
    return cluster_zones(read_table(spark, data_dir, "street_lights"), count).drop(
        *POSITION
    )


def almanac_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias in each substation's monthly energy caused by using one almanac for all latitudes."""
    model = LightingModel.from_folder(spark, data_dir)
    return almanac.almanac_bias(model.street_lights, model.darkness())

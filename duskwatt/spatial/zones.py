"""K-means clustering of lights by latitude and longitude into compact zones for field crews."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskwatt.operators.inventory import LIGHT_ID, filter_geolocated_lights
from duskwatt.sources.scratch import materialize, materialize_counted
from duskwatt.spatial.proximity import POSITION


def cluster_zones(
    inventory: DataFrame, num_zones: int = 12, tolerance: float = 0.01, seed: int = 0
) -> DataFrame:
    """Assign each geolocated light to the `zone` with the nearest centre, including the centre's coordinates.

    No zone is empty, so there are fewer than `num_zones` only if there are fewer distinct positions. Iteration
    stops once recomputing the centres would cut the sum of squared distances by a fraction of at most `tolerance`.
    """
    lights = materialize(filter_geolocated_lights(inventory))
    sites, num_sites = materialize_counted(lights.groupBy(*POSITION).count())
    if num_sites <= num_zones:
        return _assign_nearest_centre(
            lights, np.array(sorted(sites.select(POSITION).collect())).reshape(-1, 2)
        )
    points = sites.select(
        array_to_vector(F.array(*POSITION)).alias("features"), "count"
    )
    centres = (
        KMeans(k=num_zones, seed=seed, weightCol="count").fit(points).clusterCenters()
    )
    # If KMeans returns too few centres, pad with duplicates. Their clusters are empty, so refinement reseeds them.
    return _assign_nearest_centre(
        lights, refine_centres(lights, np.resize(centres, (num_zones, 2)), tolerance)
    )


def refine_centres(
    lights: DataFrame, centres: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run k-means on all lights until convergence, starting from (latitude, longitude) centres such as last year's."""
    while (new_centres := _update_centres(lights, centres, tolerance)) is not None:
        centres = new_centres
    return centres


def _assign_nearest_centre(lights: DataFrame, centres: np.ndarray) -> DataFrame:
    def double_array_sql(exprs) -> str:
        return f"CAST(array({', '.join(exprs)}) AS array<double>)"

    latitudes, longitudes = (
        [f"{value!r}D" for value in axis.tolist()] for axis in centres.T
    )
    distances = double_array_sql(
        f"pow(latitude - {lat}, 2) + pow(longitude - {lon}, 2)"
        for lat, lon in zip(latitudes, longitudes, strict=True)
    )
    return (
        lights.withColumn("distances", F.expr(distances))
        .withColumn(
            "zone", F.expr("int(array_position(distances, array_min(distances))) - 1")
        )
        .selectExpr(
            LIGHT_ID,
            *POSITION,
            "zone",
            f"{double_array_sql(latitudes)}[zone] AS centre_latitude",
            f"{double_array_sql(longitudes)}[zone] AS centre_longitude",
        )
    )


def _update_centres(
    lights: DataFrame, centres: np.ndarray, tolerance: float
) -> np.ndarray | None:
    """Run one k-means iteration over all lights and return the updated centres, or None if converged."""
    delta_lat, delta_lon = (F.col(axis) - F.col(f"centre_{axis}") for axis in POSITION)
    assigned = _assign_nearest_centre(lights, centres).withColumn(
        "cost", delta_lat * delta_lat + delta_lon * delta_lon
    )
    per_zone = assigned.groupBy("zone").agg(
        F.count("*"), F.sum("cost"), F.avg(delta_lat), F.avg(delta_lon)
    )
    stats = np.array(per_zone.collect(), dtype=float)
    nonempty_zones = stats[:, 0].astype(int)
    sizes = stats[:, 1]
    costs = stats[:, 2]
    shifts = stats[:, 3:]

    new_centres = centres.copy()
    if len(nonempty_zones) < len(centres):
        farthest_point = (
            assigned.orderBy(F.desc("cost"), *POSITION).select(POSITION).first()
        )
        new_centres[np.setdiff1d(np.arange(len(centres)), nonempty_zones)[0]] = (
            farthest_point
        )
        return new_centres
    new_centres[nonempty_zones] += shifts
    cost_reduction = sizes @ ((new_centres - centres)[nonempty_zones] ** 2).sum(axis=1)
    return new_centres if cost_reduction > tolerance * costs.sum() else None

"""Distance joins, implemented as equi-joins on a 3D grid of cubes.

Probes and targets must have a valid `latitude` and `longitude`, and their other column names must differ. Each
target is assigned to one cube of an earth-centred grid, and each probe is exploded to the few cubes its radius
overlaps. A chord is never longer than its arc, so no pair is missed, even at the poles or the date line.
"""

from collections.abc import Callable
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskwatt.functions.geo import distance_m, to_earth_centred
from duskwatt.operators.joins import splittable_join, union_all
from duskwatt.sources.scratch import materialize, materialize_counted

POSITION = ["latitude", "longitude"]
TARGET_POSITION = ["target_latitude", "target_longitude"]

_AXES = ("x", "y", "z")
_CUBE_SIDE_IN_RADII = 4
_ROUNDING_SLACK_M = 1e-6

# A cube with more targets than this is dense, and its join key is salted to mitigate skew.
TARGETS_PER_SHARE = 1000

_WIDENING = 4
_NARROWEST_M = 0.005
_WAVE_GROWTH = 16


def find_pairs_within(
    probes: DataFrame, targets: DataFrame, radius_m: float
) -> DataFrame:
    """Return all probe-target pairs within `radius_m`, including `TARGET_POSITION` and `distance_m`."""
    return _distance_join(
        probes,
        targets,
        radius_m,
        _find_dense_cubes(targets, radius_m, TARGETS_PER_SHARE),
    )


def expanding_radius_search(
    probes: DataFrame,
    targets: DataFrame,
    radius_m: float,
    has_enough: Callable[[float], Column],
) -> DataFrame:
    """Find pairs like `find_pairs_within`, stopping early for probes that have enough nearby targets.

    Probes must have distinct positions. In dense areas nearly all targets are within range of each other, so
    the search starts with a radius small enough that no cube is dense and expands it step by step. A probe is
    dropped from later steps once `has_enough(radius)`, an aggregate over its pairs within that radius, is
    true. The result may contain duplicate pairs.
    """
    steps = [(radius_m, _find_dense_cubes(targets, radius_m, TARGETS_PER_SHARE))]
    while steps[-1][1] is not None and steps[-1][0] > _NARROWEST_M:
        next_radius_m = steps[-1][0] / _WIDENING
        steps.append(
            (
                next_radius_m,
                _find_dense_cubes(
                    targets, next_radius_m, TARGETS_PER_SHARE // _WIDENING**2
                ),
            )
        )

    results = []
    for step_m, dense_cubes in reversed(steps[1:]):
        results.append(
            materialize(_distance_join(probes, targets, step_m, dense_cubes))
        )
        resolved = (
            results[-1]
            .groupBy(*POSITION)
            .agg(has_enough(step_m).alias("done"))
            .filter("done")
            .select(POSITION)
        )
        probes = materialize(splittable_join(probes, resolved, POSITION, "anti"))
    return union_all([*results, _distance_join(probes, targets, *steps[0])])


def find_min_within(
    probes: DataFrame, targets: DataFrame, radius_m: float, number: str
) -> DataFrame:
    """Return each probe that has targets within `radius_m`, with the minimum of their `number` column.

    Probes must have distinct positions. Dense targets are searched in passes with an increasing threshold on
    `number`. A probe is resolved by the first pass that matches it, so it joins only a fraction of a dense area.
    """

    def aggregate_min(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy(probes.columns).agg(F.min(number).alias(number))

    dense_cubes = _find_dense_cubes(targets, radius_m, TARGETS_PER_SHARE)
    results = []
    for threshold in _search_thresholds(targets, radius_m, number, dense_cubes):
        results.append(
            materialize(
                aggregate_min(
                    find_pairs_within(
                        probes, targets.filter(F.col(number) <= threshold), radius_m
                    )
                )
            )
        )
        probes = splittable_join(probes, results[-1].select(POSITION), POSITION, "anti")
    return union_all(
        [
            *results,
            aggregate_min(_distance_join(probes, targets, radius_m, dense_cubes)),
        ]
    )


def split_by_density(
    points: DataFrame, radius_m: float
) -> tuple[DataFrame, DataFrame | None]:
    """Split points into sparse (a bounded number within `radius_m` of any position) and dense (None if empty)."""
    dense_cubes = _find_dense_cubes(points, radius_m, TARGETS_PER_SHARE // 10)
    if dense_cubes is None:
        return points, None
    keyed_points = _with_cube_key(points, radius_m)
    sparse, dense = (
        splittable_join(keyed_points, dense_cubes, ["cube"], how)
        for how in ("anti", "semi")
    )
    return materialize(sparse.select(points.columns)), materialize(
        dense.select(points.columns)
    )


def _search_thresholds(
    targets: DataFrame, radius_m: float, number: str, dense_cubes: DataFrame | None
) -> list[int]:
    """Return increasing approximate percentiles of `number` over targets in dense cubes; empty if there are none."""
    if dense_cubes is None:
        return []
    num_passes = ceil(log(dense_cubes.agg(F.max("shares")).first()[0], _WAVE_GROWTH))
    dense_targets = splittable_join(
        _with_cube_key(targets, radius_m), dense_cubes, ["cube"], "semi"
    )
    return dense_targets.agg(
        F.percentile_approx(
            number, [_WAVE_GROWTH**-i for i in range(num_passes, 0, -1)]
        )
    ).first()[0]


def _with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    return points.withColumns(
        dict(zip(_AXES, to_earth_centred(*POSITION), strict=True))
    )


def _with_cube_key(targets: DataFrame, radius_m: float) -> DataFrame:
    side_m = radius_m * _CUBE_SIDE_IN_RADII
    return _with_cartesian_coordinates(targets).withColumn(
        "cube", F.xxhash64(*(F.floor(F.col(axis) / side_m) for axis in _AXES))
    )


def _explode_to_overlapping_cubes(probes: DataFrame, radius_m: float) -> DataFrame:
    side_m = radius_m * _CUBE_SIDE_IN_RADII
    buffer_m = radius_m + _ROUNDING_SLACK_M
    exploded = _with_cartesian_coordinates(probes)
    for axis in _AXES:
        indices = F.sequence(
            F.floor((F.col(axis) - buffer_m) / side_m),
            F.floor((F.col(axis) + buffer_m) / side_m),
        )
        exploded = exploded.withColumn(f"cube_{axis}", F.explode(indices))
    return exploded.withColumn("cube", F.xxhash64(*(f"cube_{axis}" for axis in _AXES)))


def _find_dense_cubes(
    targets: DataFrame, radius_m: float, threshold: int
) -> DataFrame | None:
    """Return cubes with more than `threshold` targets and their salt counts (`shares`), or None if there are none."""
    cubes = (
        _with_cube_key(targets, radius_m)
        .groupBy("cube")
        .count()
        .filter(F.col("count") > threshold)
    )
    dense_cubes, count = materialize_counted(
        cubes.select("cube", F.ceil(F.col("count") / TARGETS_PER_SHARE).alias("shares"))
    )
    return dense_cubes if count else None


def _distance_join(
    probes: DataFrame,
    targets: DataFrame,
    radius_m: float,
    dense_cubes: DataFrame | None,
) -> DataFrame:
    keyed_probes, keyed_targets, join_keys = (
        _explode_to_overlapping_cubes(probes, radius_m),
        _with_cube_key(targets, radius_m),
        ["cube"],
    )
    if dense_cubes is not None:
        keyed_probes, keyed_targets = (
            splittable_join(df, dense_cubes, join_keys, "left")
            for df in (keyed_probes, keyed_targets)
        )
        num_salts, join_keys = F.coalesce("shares", F.lit(1)), ["cube", "share"]
        keyed_targets = keyed_targets.withColumn(
            "share", F.pmod(F.xxhash64(*targets.columns), num_salts)
        )
        keyed_probes = keyed_probes.withColumn(
            "share", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        # These rows are small but expensive to join, so set the partition count to stop AQE coalescing by size.
        num_partitions = int(
            probes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        keyed_probes, keyed_targets = keyed_probes.repartition(
            num_partitions, *join_keys
        ), keyed_targets.drop("shares")

    keyed_targets = keyed_targets.withColumnsRenamed(
        {name: f"target_{name}" for name in (*POSITION, *_AXES)}
    )
    squared_chord = " + ".join(
        f"({axis} - target_{axis}) * ({axis} - target_{axis})" for axis in _AXES
    )
    target_columns = [
        f"target_{name}" if name in POSITION else name for name in targets.columns
    ]
    return (
        splittable_join(keyed_probes, keyed_targets, join_keys)
        .filter(F.expr(squared_chord) <= (radius_m + _ROUNDING_SLACK_M) ** 2)
        .select(
            *probes.columns,
            *target_columns,
            distance_m(*POSITION, *TARGET_POSITION).alias("distance_m"),
        )
        .filter(F.col("distance_m") <= radius_m)
    )

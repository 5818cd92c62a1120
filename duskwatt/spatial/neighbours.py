"""Spatial neighbour analyses of lights: co-location, connected runs and circuit inference.

All analyses use only lights with a unique id and a valid position. Lights with identical coordinates are
deduplicated into one site for searching, since thousands may share a default position.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskwatt.functions.geo import bearing
from duskwatt.functions.text import nonblank_key, valid_circuit_key
from duskwatt.operators.graph import connected_components, nearest_sources
from duskwatt.operators.inventory import LIGHT_ID, filter_geolocated_lights
from duskwatt.operators.joins import splittable_join
from duskwatt.operators.ordering import min_row_per_key, with_row_number
from duskwatt.sources.scratch import materialize
from duskwatt.spatial.proximity import (
    POSITION,
    TARGET_POSITION,
    find_min_within,
    find_pairs_within,
    split_by_density,
    expanding_radius_search,
)

# Graph iterations are partitioned into regions this many degrees wide (about 20 km), which few streets cross.
_REGION_DEGREES = 0.2

_MILLIMETRE = 0.001
_SECTORS = 7


def _region_key() -> Column:
    return F.xxhash64(
        *(F.floor(F.col(axis) / _REGION_DEGREES) for axis in POSITION)
    ).alias("region")


def _lights_with_circuit(inventory: DataFrame) -> DataFrame:
    return materialize(
        filter_geolocated_lights(inventory, valid_circuit_key().alias("circuit_key"))
    )


def _distinct_sites(lights: DataFrame, name: str) -> DataFrame:
    """Return one row per distinct position, with its minimum light id in column `name`."""
    return lights.groupBy(*POSITION).agg(F.min(LIGHT_ID).alias(name))


def find_colocated_lights(inventory: DataFrame, radius_m: float = 3) -> DataFrame:
    """Return pairs of lights within `radius_m` as potential duplicates, flagging those that share a pole."""
    lights = materialize(
        filter_geolocated_lights(inventory, nonblank_key("pole").alias("pole"))
    )
    first, second = (
        lights.withColumnsRenamed({LIGHT_ID: f"{side}_id", "pole": f"{side}_pole"})
        for side in ("first", "second")
    )
    same_pole = F.coalesce(F.col("first_pole") == F.col("second_pole"), F.lit(False))
    return (
        find_pairs_within(first, second, radius_m)
        .filter(F.col("first_id") < F.col("second_id"))
        .select("first_id", "second_id", "distance_m", same_pole.alias("same_pole"))
    )


def find_nearest_circuit(inventory: DataFrame, radius_m: float = 200) -> DataFrame:
    """Match each light without a circuit to the nearest light within `radius_m` that has one, if any.

    Distances are rounded to the millimetre for comparison, and ties are broken by the smallest id.
    """
    lights = _lights_with_circuit(inventory)
    unassigned_lights = lights.filter(F.col("circuit_key").isNull()).drop("circuit_key")
    circuit_sites = min_row_per_key(
        lights.dropna(subset="circuit_key"), POSITION, [LIGHT_ID], ["circuit_key"]
    )
    candidates = expanding_radius_search(
        unassigned_lights.select(POSITION).distinct(),
        circuit_sites.withColumnRenamed(LIGHT_ID, "neighbour_id"),
        radius_m,
        has_enough=lambda searched_m: F.min("distance_m") < searched_m - _MILLIMETRE,
    )
    distance_mm = F.floor(F.col("distance_m") * 1000 + 0.5)
    nearest = min_row_per_key(
        candidates,
        POSITION,
        [distance_mm, "neighbour_id"],
        ["circuit_key", "distance_m"],
    )
    return splittable_join(unassigned_lights, nearest, POSITION, "left").drop(*POSITION)


def _has_neighbour_in_all_sectors(searched_m: float) -> Column:
    """Return an aggregate expression that is true when a site has a neighbour in every compass sector.

    Sectors are under 60 degrees wide, so any farther site is closer to one of those neighbours than to this
    site. Shorter edges therefore already connect it to the same run, making a direct edge redundant.
    """
    sector = (
        F.floor((bearing(*POSITION, *TARGET_POSITION) + 180) * _SECTORS / 360)
        % _SECTORS
    )
    return (
        F.count_distinct(F.when(F.col("distance_m") > _MILLIMETRE / 100, sector))
        == _SECTORS
    )


def find_connected_runs(inventory: DataFrame, link_m: float = 50) -> DataFrame:
    """Assign each light to a run (a connected component with edges up to `link_m`), with light and circuit counts."""
    lights = _lights_with_circuit(inventory)
    sites = materialize(_distinct_sites(lights, "node"))
    pairs = expanding_radius_search(
        *(sites.withColumnRenamed("node", side) for side in "ab"),
        link_m,
        _has_neighbour_in_all_sectors,
    )
    edges = (
        pairs.filter(F.col("a") != F.col("b"))
        .select("a", "b", _region_key())
        .hint("rebalance", "region")
    )
    labelled_sites = splittable_join(
        sites, connected_components(edges), ["node"], "left"
    )
    run_members = materialize(
        splittable_join(lights, labelled_sites, POSITION).select(
            LIGHT_ID, "circuit_key", F.coalesce("component", "node").alias("component")
        )
    )
    run_stats = run_members.groupBy("component").agg(
        F.min(LIGHT_ID).alias("run_id"),
        F.count("*").alias("run_lights"),
        F.count_distinct("circuit_key").alias("run_circuits"),
    )
    return splittable_join(run_members, run_stats, ["component"]).drop(
        "circuit_key", "component"
    )


def _dense_site_label_candidates(
    crowded: DataFrame, link_m: float, labels: DataFrame
) -> DataFrame:
    """For each dense site, return the minimum label among dense sites within `link_m`, with one hop added."""
    # Break ties between equal labels by hash, so the lowest ranks are spread across the whole dense area.
    frontier = crowded.join(labels, "node").withColumns(
        {"everyone": F.lit(0), "luck": F.xxhash64("node")}
    )
    ranked = materialize(
        with_row_number(frontier, ["everyone"], ["hops", "source", "luck"], "place")
    )
    min_ranks = find_min_within(
        crowded, ranked.select(*POSITION, "place"), link_m, "place"
    )
    candidates = splittable_join(
        min_ranks, ranked.select("place", "hops", "source"), ["place"]
    )
    return candidates.select(
        _region_key(), "node", (F.col("hops") + 1).alias("hops"), "source"
    )


def propagate_circuits(inventory: DataFrame, link_m: float = 50) -> DataFrame:
    """Infer each missing circuit from the light with a known circuit that is the fewest hops away.

    Each hop is at most `link_m` long, and ties are broken by the smallest source id. Edges between dense sites
    are never materialized: those sites are searched from the frontier of most recently reached ones instead.
    """
    lights = _lights_with_circuit(inventory)
    has_circuit = F.col("circuit_key").isNotNull()
    unassigned_lights = lights.filter(~has_circuit).drop("circuit_key")
    nodes = materialize(_distinct_sites(unassigned_lights, "node"))
    source_neighbours = find_min_within(
        nodes, _distinct_sites(lights.filter(has_circuit), "source"), link_m, "source"
    )
    first_hops = materialize(
        source_neighbours.select(
            _region_key(), "node", F.lit(1).alias("hops"), "source"
        )
    )

    def build_edges(origins: DataFrame, destinations: DataFrame) -> DataFrame:
        # One hop is already the minimum, so sites adjacent to a source need no incoming edges.
        unreached = splittable_join(
            destinations, first_hops.select("node"), ["node"], "anti"
        )
        pairs = find_pairs_within(
            unreached, origins.withColumnRenamed("node", "origin"), link_m
        )
        return pairs.filter(F.col("origin") != F.col("node")).select(
            _region_key(), "origin", "node"
        )

    sparse, dense = split_by_density(nodes, link_m)
    edges = build_edges(sparse, nodes)
    dense_search = None
    if dense is not None:
        edges = edges.union(build_edges(dense, sparse))
        dense_search = partial(_dense_site_label_candidates, dense, link_m)
    reached = nearest_sources(materialize(edges), first_hops, unlisted=dense_search)

    circuits = lights.filter(has_circuit).select(
        F.col(LIGHT_ID).alias("source"), "circuit_key"
    )
    site_circuits = splittable_join(
        splittable_join(nodes, reached, ["node"]), circuits, ["source"]
    )
    return splittable_join(unassigned_lights, site_circuits, POSITION, "left").select(
        LIGHT_ID, "hops", F.col("source").alias("source_id"), "circuit_key"
    )

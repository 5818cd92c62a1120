"""Tests for neighbour searches in dense clusters of lights and for crew zone clustering."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from duskwatt.sources.tables import read_table, create_local_dataframe
from duskwatt.spatial import neighbours, proximity, queries, sql
from duskwatt.spatial.zones import refine_centres, cluster_zones
from tests.compare import assert_matches_sql, row_counts
from tests.town import light

DEGREES_PER_METRE = 1 / 111_195


def light_at(light_id, north_m, east_m, circuit="21B4"):
    position = {
        "latitude": 1 + north_m * DEGREES_PER_METRE,
        "longitude": 1 + east_m * DEGREES_PER_METRE,
    }
    return light(light_id, circuit=circuit) | position


@pytest.fixture
def crowded_dir(folder_of, monkeypatch):
    """Write three dense clusters, the first two just within link distance, and a group of colocated lights."""
    monkeypatch.setattr(proximity, "TARGETS_PER_SHARE", 150)
    rng = Random(5)
    points = [
        (rng.uniform(0, 20), west + rng.uniform(0, 20))
        for west in (0, 69, 140)
        for _ in range(250)
    ]
    points += [(10, -45)] * 40 + [(10, 200 + 40 * step) for step in range(8)]
    ids = rng.sample(range(10_000), len(points))
    circuits = [
        f"21F{rng.randrange(3)}" if east < 20 and rng.random() < 0.8 else None
        for _, east in points
    ]
    lights = [
        light_at(n, *point, circuit)
        for n, point, circuit in zip(ids, points, circuits, strict=True)
    ]
    return folder_of(street_lights=lights)


@pytest.mark.parametrize(
    "name",
    ["colocated_lights", "nearest_circuit_fill", "lighting_runs", "circuit_spread"],
)
def test_dense_cluster_results_match_brute_force(spark, crowded_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, crowded_dir),
        crowded_dir,
        getattr(sql, name.upper()),
    )


@pytest.mark.parametrize(
    "approach",
    [[], [(-1, 10, -75, "21F1"), (-2, 10, -40, None)]],
    ids=["alone", "reached"],
)
def test_circuit_propagation_avoids_materializing_dense_cluster_edges(
    spark, folder_of, monkeypatch, approach
):
    original_search = neighbours.nearest_sources
    edge_counts = []

    def counting_search(edges, *args, **kwargs):
        edge_counts.append(edges.count())
        return original_search(edges, *args, **kwargs)

    monkeypatch.setattr(neighbours, "nearest_sources", counting_search)
    rng = Random(1)
    for size in (1000, 2000):
        cluster = [
            (n, rng.uniform(0, 20), rng.uniform(0, 20), None) for n in range(size)
        ]
        result = queries.circuit_spread(
            spark,
            folder_of(street_lights=[light_at(*row) for row in cluster + approach]),
        )
        actual = row_counts(
            result.where("object_id_1 >= 0").select("hops", "source_id")
        )
        assert set(actual) == ({(2, -1), (3, -1)} if approach else {(None, None)})
        assert edge_counts[-1] <= size


def test_expanding_radius_search_avoids_all_pairs_in_dense_clusters(spark, crowded_dir):
    points = (
        read_table(spark, crowded_dir, "street_lights")
        .select(proximity.POSITION)
        .distinct()
    )
    pairs = proximity.expanding_radius_search(
        points, points, 50, has_enough=lambda _: F.count("*") > 1
    )
    assert pairs.count() < proximity.find_pairs_within(points, points, 50).count() / 10


@pytest.mark.parametrize("number", ["xxhash64(latitude)", "bigint(longitude * 1e9)"])
def test_find_min_within_matches_brute_force_for_any_value_order(
    spark, crowded_dir, monkeypatch, number
):
    monkeypatch.setattr(proximity, "TARGETS_PER_SHARE", 10)
    probes = (
        read_table(spark, crowded_dir, "street_lights")
        .select(proximity.POSITION)
        .distinct()
    )
    targets = probes.withColumn("n", F.expr(number))
    expected = (
        proximity.find_pairs_within(probes, targets, 50)
        .groupBy(proximity.POSITION)
        .min("n")
    )
    assert row_counts(
        proximity.find_min_within(probes, targets, 50, "n")
    ) == row_counts(expected)


def assert_valid_zones(zones_df, zone_count):
    """Validate the zones and return their sum of squared distances relative to that of a single centroid."""
    zones_pdf = zones_df.toPandas()
    points = zones_pdf[["latitude", "longitude"]].to_numpy()
    assigned_centres = zones_pdf[["centre_latitude", "centre_longitude"]].to_numpy()
    costs = ((points - assigned_centres) ** 2).sum(axis=1)
    assert sorted(zones_pdf.zone.unique()) == list(range(zone_count))
    min_costs = (
        ((points[:, None] - np.unique(assigned_centres, axis=0)) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert costs == pytest.approx(min_costs, abs=1e-15)
    means = (
        zones_pdf.groupby("zone")[["latitude", "longitude"]]
        .transform("mean")
        .to_numpy()
    )
    assert ((points - means) ** 2).sum() >= 0.98 * costs.sum()
    return costs.sum() / ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("scale", [0.001, 0.01, 0.1])
def test_zones_are_compact_and_converged(spark, data_dir, scale):
    assert (
        assert_valid_zones(
            cluster_zones(read_table(spark, data_dir(scale), "street_lights")), 12
        )
        < 1 / 8
    )


def test_zone_clustering_handles_edge_case_rows(spark, odd_dir):
    assert (
        assert_valid_zones(
            cluster_zones(read_table(spark, odd_dir, "street_lights")), 12
        )
        < 1 / 8
    )


def test_one_zone_per_position_when_fewer_positions_than_zones(spark, folder_of):
    folder = folder_of(street_lights=[light_at(n, n % 5, 0) for n in range(40)])
    assert (
        assert_valid_zones(cluster_zones(read_table(spark, folder, "street_lights")), 5)
        == 0
    )


def test_empty_cluster_centre_is_reseeded_at_a_light(spark):
    rows = [(n, 1.0, float(n)) for n in (1, 2, 9)]
    lights = create_local_dataframe(
        spark, rows, "object_id_1 long, latitude double, longitude double"
    )
    assert refine_centres(
        lights, np.array([[1.0, 1.0], [80.0, 80.0]]), tolerance=0.01
    ).tolist() == [[1.0, 1.5], [1.0, 9.0]]

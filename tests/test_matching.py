"""Tests for street name matching and light identity resolution, using synthetic towns and injected data errors."""

from collections import defaultdict
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from duskwatt.matching import queries
from duskwatt.matching.identity import Identities, track_identities
from duskwatt.matching.streets import normalize_street_names
from duskwatt.operators.sql import FILTER_REPORT_MONTH
from duskwatt.sources.tables import read_table, create_local_dataframe
from tests.compare import assert_matches_sql, row_counts

POLE_SPACING = 0.0003


def group_by_label(labelled_members) -> set[frozenset]:
    groups = defaultdict(set)
    for member, label in labelled_members:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def street(first_id, names, north=30.0, east=-119.0, circuit=None) -> list[dict]:
    """Build one light record per street name, spaced about 30 m apart along a line."""
    common_fields = {"latitude": north, "circuit": circuit}
    return [
        common_fields
        | {
            "object_id_1": first_id + n,
            "street": name,
            "longitude": east + n * POLE_SPACING,
        }
        for n, name in enumerate(names)
    ]


def test_normalizes_street_names(spark):
    expected = {
        "  ÖSTER  Ave. ": "oster avenue",
        "D'Arcy-Hill Rd": "darcy hill road",
        "N Main St": "north main street",
        "St Anne St": "st anne street",
        "E St": "e street",
        "Dr": "dr",
        "灯具 路": "灯具 路",
    }
    spellings = create_local_dataframe(
        spark, [(text,) for text in [*expected, " ", "?", None]], "street string"
    )
    assert dict(normalize_street_names(spellings).collect()) == expected


def test_spelling_variants_merge_only_when_connected(spark, folder_of):
    variants = ["ALDER ST", "Aldr Street", "Adler St.", "Aldor Street", "Allder Street"]
    alder_names = ["Alder Street"] * 5 + variants + ["Alder Street"] * 30
    streets = [
        [
            *street(0, alder_names, circuit="21F1"),
            {"object_id_1": 99, "street": "Aldr St", "circuit": "21f1 "},
        ],
        street(100, ["Alder Street"] * 5, north=30.1),
        street(200, ["Aldr Street"] * 2, north=30.2),
        street(300, ["Alder Avenue"] * 3, north=30.0003),
        street(400, ["Morabrix Lane"] * 9, north=30.3),
        street(500, ["Morebrix Lane"] * 6, north=30.3003),
        street(600, ["101st Street"] * 9, north=30.4),
        street(700, ["11st Street"], north=30.4003),
        street(800, ["Elm Road"] * 9, north=30.5),
        street(900, ["Elk Road"], north=30.5003),
        street(1000, [None, " "]),
    ]
    result = queries.street_name_matching(
        spark, folder_of(street_lights=sum(streets, []))
    ).collect()
    expected = {
        frozenset(light["object_id_1"] for light in lights) for lights in streets
    }
    assert (
        group_by_label((row.object_id_1, row.street_id) for row in result) == expected
    )
    assert {row.street_name for row in result if row.object_id_1 < 200} == {
        "Alder Street"
    }
    assert sorted(row.object_id_1 for row in result if row.respelt) == [6, 7, 8, 9, 99]
    assert {row.street_id for row in result if row.object_id_1 >= 1000} == {None}


def test_street_segments_merge_transitively(spark, folder_of):
    near = street(1, ["Alder Street"] * 10, circuit="21F1")
    far = street(20, ["Alder Street"] * 30, 30.1, circuit="21F1")
    result = queries.street_name_matching(
        spark, folder_of(street_lights=street(0, ["Aldr Street"]) + near + far)
    )
    assert list(row_counts(result.select("street_id", "street_name")).values()) == [41]
    assert result.filter("respelt").select("object_id_1", "street_name").collect() == [
        (0, "Alder Street")
    ]


def test_display_name_prefers_unabbreviated_spelling_even_if_less_frequent(
    spark, folder_of
):
    lights = street(
        0, ["Birch Rd", "Birch Rd", "BIRCH ROAD", "BIRCH ROAD", "Birch Road "]
    )
    result = queries.street_name_matching(spark, folder_of(street_lights=lights))
    assert row_counts(result.select("street_name")) == {("Birch Road",): 5}


def test_corrects_typos_injected_into_sample_data(spark, sample_dir, tmp_path):
    before = queries.street_name_matching(spark, sample_dir).filter("NOT respelt")
    has_typo = F.col("object_id_1") % 23 == 0
    corrupted_street = F.when(has_typo, F.overlay("street", F.lit(""), 5, 1)).otherwise(
        F.col("street")
    )
    lights = read_table(spark, sample_dir, "street_lights").withColumn(
        "street", corrupted_street
    )
    lights.write.parquet(str(tmp_path / "street_lights.parquet"))
    after = queries.street_name_matching(spark, str(tmp_path)).filter(has_typo)
    comparison_df = before.join(after, "object_id_1").select(
        before["street_name"] == after["street_name"]
    )
    matches = [is_match for (is_match,) in comparison_df.collect()]
    assert len(matches) > 100
    assert sum(matches) / len(matches) > 0.93


def test_matching_preserves_edge_case_rows_and_total_energy(spark, odd_dir):
    matched = queries.street_name_matching(spark, odd_dir).select(
        "object_id_1", "street"
    )
    assert_matches_sql(
        matched, odd_dir, "SELECT object_id_1, street FROM street_lights"
    )
    totals = queries.street_energy(spark, odd_dir).agg(
        F.sum("lights").alias("n"), F.sum("total_kwh").alias("kwh")
    )
    expected = f"SELECT count(*) AS n, sum(est_kwh)::BIGINT AS kwh FROM ({FILTER_REPORT_MONTH})"
    assert_matches_sql(totals, odd_dir, expected)


def make_physical_lights(count: int, rng: Random) -> list[dict]:
    """Generate lights with a ground-truth ID in `comments`. Every tenth light shares a pole with the previous one."""
    lights = []
    for index in range(count):
        pole = index - (index % 10 == 1)
        light = {
            "object_id": rng.choice([0, *[5000 + index] * 9]),
            "tag_number": f"T{index % 300}",
            "pole": f"P{pole}",
            "image_path": rng.choice([None, f"{index}.jpg"]),
            "date_installed": date(2000, 1, 1) + timedelta(days=rng.randrange(8000)),
        }
        light = {
            name: None if rng.random() < 0.06 else value
            for name, value in light.items()
        }
        position = {"latitude": 30.0, "longitude": -119 + pole * POLE_SPACING}
        lights.append(
            {"object_id_1": index, "comments": str(index), **position, **light}
        )
    return lights


def make_next_export(lights: list[dict], rng: Random) -> list[dict]:
    def apply_drift(light: dict) -> dict:
        changes = [
            {"object_id_1": light["object_id_1"] + 100_000},
            {"object_id_1": light["object_id_1"] + 1},
            {"tag_number": f"N{rng.randrange(1000)}"},
            {"latitude": light["latitude"] + rng.uniform(-3e-5, 3e-5)},
            {"date_installed": date(2025, 1, 1)},
        ]
        return light | {
            name: value
            for change in changes
            if rng.random() < 0.07
            for name, value in change.items()
        }

    return [apply_drift(light) for light in lights]


def test_light_keys_are_stable_across_exports_with_drift(spark, folder_of):
    rng = Random(11)
    lights, identities, assignments = make_physical_lights(1000, rng), Identities(), []
    for name in ("first", "second", "third"):
        sampled = [light for light in lights if rng.random() < 0.95]
        export = read_table(
            spark, folder_of(street_lights=sampled + sampled[:5]), "street_lights"
        )
        identities = identities.carry_to(name, export)
        rows = identities.attach(export).select("comments", "light_key").collect()
        assert len(rows) == len(sampled) + 5
        assignments += [(name, *row) for row in rows]
        lights = make_next_export(lights, rng)

    expected_groups = group_by_label(
        ((name, light), light) for name, light, _ in assignments
    )
    actual_groups = group_by_label(
        ((name, light), key) for name, light, key in assignments
    )
    assert len(expected_groups & actual_groups) / len(expected_groups) > 0.99
    assert sum(len({light for _, light in group}) > 1 for group in actual_groups) <= 2


def test_lights_sharing_a_pole_keep_keys_after_renumbering(spark, folder_of):
    def make_light(pole, latitude, model, watts):
        location = {"pole": pole, "latitude": latitude, "longitude": -119.0}
        return location | {
            "date_installed": date(2010, 5, 5),
            "model": model,
            "wattage": watts,
        }

    pair = [make_light("P1", 30.0, "A", 100), make_light("P1", 30.0, "B", 250)]
    mast = [make_light("P2", 31.0, "C", 400)] * 12
    identities, keys = Identities(), []
    for name, ids in {
        "first": range(14),
        "second": [901, 900, *range(502, 514)],
    }.items():
        lights = [
            light | {"object_id_1": ids[n], "comments": str(n)}
            for n, light in enumerate(pair + mast)
        ]
        export = read_table(spark, folder_of(street_lights=lights), "street_lights")
        identities = identities.carry_to(name, export)
        keys.append(
            dict(identities.attach(export).select("comments", "light_key").collect())
        )
    assert keys[0] == keys[1]
    assert len(set(keys[1].values())) == 14


def track_keys_across_exports(spark, folder_of, *exports: list[dict]) -> list[dict]:
    """Process exports in order and return a `comments` to `light_key` mapping for each."""
    identities, keys = Identities(), []
    for index, lights in enumerate(exports):
        export = read_table(spark, folder_of(street_lights=lights), "street_lights")
        identities = identities.carry_to(str(index), export)
        keys.append(
            dict(identities.attach(export).select("comments", "light_key").collect())
        )
    return keys


@pytest.mark.parametrize(
    "first_id, spacing",
    [(1000, POLE_SPACING), (0, POLE_SPACING), (1000, POLE_SPACING / 6)],
)
def test_lights_with_placeholder_pole_keep_keys_when_one_is_removed(
    spark, folder_of, first_id, spacing
):
    common = {
        "pole": "UNKNOWN",
        "date_installed": date(2010, 5, 5),
        "model": "A",
        "wattage": 100,
        "latitude": 30.0,
    }
    lights = [
        common | {"object_id_1": n, "comments": str(n), "longitude": -119 + n * spacing}
        for n in range(200)
    ]
    resurveyed = [
        light | {"object_id_1": first_id + n, "latitude": 30.00001}
        for n, light in enumerate(lights[1:])
    ]
    before, after = track_keys_across_exports(spark, folder_of, lights, resurveyed)
    assert sum(before[light] == key for light, key in after.items()) == 199


def test_identity_matching_is_stable_with_no_blocking_pairs(spark, folder_of):
    rng = Random(5)
    fields = {
        "object_id_1": (3, -1, range(60)),
        "object_id": (3, -3, range(1, 9)),
        "image_path": (3, -1, "abcdef"),
        "tag_number": (2, -1, "abcd"),
        "pole": (2, -2, "abcd"),
        "date_installed": (2, 0, [date(2010, 5, day) for day in range(1, 5)]),
    }

    def make_export(model: str) -> list[dict]:
        lights = []
        for _ in range(90):
            light = {
                name: rng.choice(values)
                for name, (_, _, values) in fields.items()
                if rng.random() < 0.6
            }
            if rng.random() < 0.8:
                latitude = 30 + rng.randrange(2) * 1e-5
                longitude = -119 + rng.randrange(9) * POLE_SPACING
                light |= {"latitude": latitude, "longitude": longitude}
            lights += [
                light,
                *(
                    light | {"object_id_1": n}
                    for n in rng.sample(range(60), rng.choice([0, 0, 3]))
                ),
            ]
        distinct = [light for n, light in enumerate(lights) if light not in lights[:n]]
        return [
            light | {"model": model, "comments": f"{model}{n}"}
            for n, light in enumerate(distinct)
        ]

    def score_pair(a: dict, b: dict) -> int:
        total = sum(
            fields[name][a[name] != b[name]]
            for name in fields
            if name in a and name in b
        )
        if "latitude" in a and "latitude" in b:
            total += (
                -3
                if a["longitude"] != b["longitude"]
                else 3 if a["latitude"] == b["latitude"] else 2
            )
        return total

    old_export = make_export("A")
    new_export = make_export("B")
    before, after = track_keys_across_exports(spark, folder_of, old_export, new_export)
    scores = {
        (a["comments"], b["comments"]): score_pair(a, b)
        for a in old_export
        for b in new_export
    }
    match_scores = {
        light: score
        for (a, b), score in scores.items()
        if before[a] == after[b]
        for light in (a, b)
    }
    assert len(set(after.values())) == len(new_export)
    assert min(match_scores.values()) >= 4
    assert (
        sum(
            score > max(match_scores.get(a, 3), match_scores.get(b, 3))
            for (a, b), score in scores.items()
        )
        == 0
    )


def test_persisted_keys_are_stable_after_renumbering_and_reprocessing(
    spark, warehouse, folder_of
):
    def resolve_keys(name, lights):
        export = read_table(spark, folder_of(street_lights=lights), "street_lights")
        return dict(
            track_identities(warehouse, name, export)
            .select("comments", "light_key")
            .collect()
        )

    lights = make_physical_lights(30, Random(3))
    initial_keys = resolve_keys("first", lights)
    assert len(set(initial_keys.values())) == 30
    renumbered = [
        light | {"object_id_1": light["object_id_1"] + 500} for light in lights
    ]
    assert [resolve_keys("second", renumbered) for _ in range(2)] == [
        initial_keys,
        initial_keys,
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_all_rows_are_counted_and_keys_are_unique_per_export(spark, request, folder):
    path = request.getfixturevalue(folder)
    result = queries.light_identity_resolution(spark, path)
    assert set(row_counts(result.select("export_name", "light_key")).values()) == {1}
    export_counts = dict(
        result.filter(F.col("light_key").isNotNull())
        .groupBy("export_name")
        .sum("copies")
        .collect()
    )
    assert (
        export_counts["prior"] == read_table(spark, path, "street_lights_prior").count()
    )
    assert export_counts["current"] == read_table(spark, path, "street_lights").count()

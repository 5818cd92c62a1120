"""Validate sketches and samples against exact counts."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from duskwatt.audits.sampling import stratified_sample
from duskwatt.reports.history import find_frequent_keys, estimate_distinct_per_rate
from duskwatt.sources.tables import read_lighting, read_table
from tests.compare import row_counts


def folded(text):
    return None if text is None else text.lower().rstrip(" ")


@pytest.fixture(params=["large", "odd"])
def folder(request, data_dir, odd_dir):
    return data_dir(0.1) if request.param == "large" else odd_dir


def normalize_history(history_df) -> list[tuple]:
    columns = (
        history_df.select("location_id", "equipment_id", "rate_code")
        .toArrow()
        .to_pydict()
        .values()
    )
    return [tuple(map(folded, row)) for row in zip(*columns, strict=True)]


def test_distinct_counts_are_within_five_percent(spark, folder):
    history_df = read_lighting(spark, folder, "rate_history")
    groups = defaultdict(list)
    for location, equipment, rate in normalize_history(history_df):
        for group in (("rate", rate), ("total", None)):
            groups[group].append((location, equipment))

    actual = {
        (row.grain, row.rate_key): row
        for row in estimate_distinct_per_rate(history_df.repartition(5)).collect()
    }
    assert actual.keys() == groups.keys()
    for group, rows in groups.items():
        locations, equipment = (
            len(set(ids) - {None}) for ids in zip(*rows, strict=True)
        )
        assert actual[group].history_rows == len(rows)
        assert actual[group].locations == pytest.approx(locations, rel=0.05, abs=2)
        assert actual[group].equipment == pytest.approx(equipment, rel=0.05, abs=2)


def assert_finds_frequent_keys(history_df):
    rows = normalize_history(history_df)
    counts = Counter(
        key
        for row in rows
        for key in (("location", row[0]), ("equipment", row[1]))
        if key[1] is not None
    )
    actual = {
        (key_type, value): estimate
        for key_type, value, estimate in find_frequent_keys(history_df).collect()
    }
    assert (
        actual.keys()
        >= {key for key, count in counts.items() if count >= 0.005 * len(rows)}
        != set()
    )
    for key, estimate in actual.items():
        assert counts[key] >= 0.004 * len(rows)
        assert abs(estimate - counts[key]) <= 0.001 * len(rows)


def test_finds_frequent_keys(spark, folder):
    assert_finds_frequent_keys(
        read_lighting(spark, folder, "rate_history").repartition(5)
    )


def test_distinguishes_keys_near_frequency_threshold_in_high_cardinality_data(spark):
    equipment = F.expr(
        "CASE WHEN id % 200 = 0 THEN 'zzIN' WHEN id % 251 = 1 THEN 'zzOUT' ELSE 'zz' || id END"
    )
    history_df = spark.range(0, 200_000, 1, 7).select(
        F.col("id").cast("string").alias("location_id"),
        equipment.alias("equipment_id"),
        F.lit("R").alias("rate_code"),
    )
    assert_finds_frequent_keys(history_df)


def test_stratified_sample_has_exact_quotas_and_no_id_bias(spark, folder):
    inventory_df = read_table(spark, folder, "street_lights")
    lights = inventory_df.select("object_id_1", "subtype_cd", "light_type").collect()
    id_counts = Counter(row[0] for row in lights)
    strata = defaultdict(list)
    for light_id, subtype, light_type in sorted(
        row for row in lights if row[0] is not None and id_counts[row[0]] == 1
    ):
        strata[folded(subtype), folded(light_type)].append(light_id)

    sample = stratified_sample(inventory_df).collect()
    quotas = {stratum: math.ceil(len(ids) / 50) for stratum, ids in strata.items()}
    assert Counter((row.subtype_key, row.type_key) for row in set(sample)) == quotas
    ranks = []
    for row in sample:
        ids = strata[row.subtype_key, row.type_key]
        assert (row.stratum_size, row.weight) == (
            len(ids),
            len(ids) / quotas[row.subtype_key, row.type_key],
        )
        ranks.append((ids.index(row.object_id_1) + 0.5) / len(ids))
    assert abs(sum(ranks) / len(ranks) - 0.5) <= 1.5 / math.sqrt(len(ranks))


def test_stratified_sample_depends_on_seed_not_row_order(spark, sample_dir):
    inventory_df = read_table(spark, sample_dir, "street_lights")
    sample = row_counts(stratified_sample(inventory_df))
    assert row_counts(stratified_sample(inventory_df.repartition(5))) == sample
    assert row_counts(stratified_sample(inventory_df, seed=1)) != sample

"""Tests that evaluate the ML models on holdout data and check for label leakage."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from duskwatt.learning import queries
from duskwatt.learning.fleet import disconnection_risk, forecast_fleet
from duskwatt.learning.lamps import classify_type, impute_wattage
from duskwatt.operators.sql import CHECK_NOT_NULL, IDENTIFIED_LIGHTS, key
from duskwatt.reports.queries import connected_lights_by_month
from duskwatt.reports.sql import SERVICE_PERIODS
from duskwatt.sources.tables import read_lighting, read_table, create_local_dataframe
from tests.compare import assert_matches_sql, row_counts
from tests.town import light, make_town_tables

HOLDOUT_FILTER = "object_id_1 % 5 = 0"


def test_wattage_imputation_outperforms_median_baseline(spark, sample_dir):
    result_pdf = queries.impute_lamp_wattage(spark, sample_dir).toPandas()
    train_pdf, test_pdf = (
        result_pdf[result_pdf.split_name == name] for name in ("train", "test")
    )
    errors = (test_pdf.predicted_wattage - test_pdf.wattage).abs()
    baseline_errors = (train_pdf.wattage.median() - test_pdf.wattage).abs()
    assert len(test_pdf) > 200
    assert errors.median() <= baseline_errors.median() / 10
    assert errors.mean() <= baseline_errors.mean() / 3


def test_light_type_accuracy_exceeds_95_percent(spark, sample_dir):
    test_pdf = (
        queries.classify_light_type(spark, sample_dir)
        .where("split_name = 'test'")
        .toPandas()
    )
    assert len(test_pdf) > 200
    assert (test_pdf.predicted_type == test_pdf.type_key).mean() > 0.95


def test_edge_case_lights_get_positive_finite_wattage(spark, odd_dir):
    result_df = queries.impute_lamp_wattage(spark, odd_dir)
    split_sql = f"if(coalesce(wattage, 0) <= 0, 'missing', if({HOLDOUT_FILTER}, 'test', 'train')) AS split_name"
    expected_sql = (
        f"SELECT object_id_1, {split_sql}, wattage FROM ({IDENTIFIED_LIGHTS})"
    )
    assert_matches_sql(result_df.drop("predicted_wattage"), odd_dir, expected_sql)
    assert all(0 < row.predicted_wattage < math.inf for row in result_df.collect())


def test_edge_case_lights_get_type_seen_in_training(spark, odd_dir):
    rows = queries.classify_light_type(spark, odd_dir).collect()
    assert {row.predicted_type for row in rows} <= {
        row.type_key for row in rows if row.split_name == "train"
    }
    assert {row.split_name for row in rows if row.type_key is None} == {"missing"}


@pytest.mark.parametrize(
    ("learn", "answer", "wrong_answer"),
    [(impute_wattage, "wattage", 9999), (classify_type, "light_type", "GAS")],
)
def test_holdout_labels_do_not_leak_into_lamp_models(
    spark, odd_dir, learn, answer, wrong_answer
):
    inventory_df = read_table(spark, odd_dir, "street_lights")
    mislabelled_df = inventory_df.withColumn(
        answer, F.when(F.expr(HOLDOUT_FILTER), wrong_answer).otherwise(F.col(answer))
    )
    before, after = (
        {row[0]: row[-1] for row in learn(df).collect()}
        for df in (inventory_df, mislabelled_df)
    )
    assert before == after


def test_predictions_are_null_without_training_rows(spark, folder_of):
    folder = folder_of(street_lights=[light(5), light(6, watts=None)])
    result_df = queries.impute_lamp_wattage(spark, folder)
    assert sorted(result_df.collect()) == [
        (5, "test", 100, None),
        (6, "missing", None, None),
    ]


def test_imputed_wattage_is_used_only_for_unestimated_lights(spark, folder_of):
    training_lights = [light(light_id, watts=150) for light_id in (1, 2, 3)]
    other_lights = [
        light(4, watts=None),
        light(None, watts=0),
        light(6, draw=0.1, watts=None),
        light(7, "", "Rental Light"),
    ]
    folder = folder_of(
        **make_town_tables() | {"street_lights": training_lights + other_lights}
    )
    assert queries.unestimated_street_energy(spark, folder).collect() == [
        ("21", 2, 1, 56)
    ]


def test_all_unestimated_edge_case_lights_are_counted(spark, odd_dir):
    expected_sql = f"""
        SELECT {key("substation")} AS substation_key, count(*) AS unestimated_lights FROM ({CHECK_NOT_NULL}) GROUP BY 1
    """
    result_df = queries.unestimated_street_energy(spark, odd_dir)
    assert_matches_sql(
        result_df.select("substation_key", "unestimated_lights"), odd_dir, expected_sql
    )


def test_disconnection_risk_ranks_disconnected_connections_higher(spark, data_dir):
    result_pdf = queries.disconnection_risk(spark, data_dir(0.1)).toPandas()
    positives = result_pdf.disconnected.sum()
    negatives = (~result_pdf.disconnected).sum()
    auc = (
        result_pdf.risk.rank()[result_pdf.disconnected].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert positives > 500
    assert auc > 0.68
    assert result_pdf.risk.sum() == pytest.approx(positives, rel=0.15)


def test_at_risk_edge_case_connections_get_valid_probability(spark, odd_dir):
    result_df = queries.disconnection_risk(spark, odd_dir)
    expected_sql = f"""
        SELECT location_key, equipment_key, start_day, end_day < DATE '2025-01-01' AS disconnected FROM ({SERVICE_PERIODS})
        WHERE location_key IS NOT NULL AND isfinite(start_day)
        QUALIFY count(*) OVER (PARTITION BY location_key, equipment_key, start_day) = 1
            AND start_day < DATE '2024-01-01' AND end_day >= DATE '2024-01-01'
    """
    assert_matches_sql(result_df.drop("risk"), odd_dir, expected_sql)
    assert all(0 <= row.risk <= 1 for row in result_df.collect())


def test_future_disconnections_and_status_do_not_leak_into_risk(spark, sample_dir):
    connections_df = read_lighting(spark, sample_dir, "billing_connections")
    equipment_df = read_lighting(spark, sample_dir, "billing_equipment")
    censored_df = connections_df.withColumns(
        {
            "disconnection_date": F.when(
                F.year("disconnection_date") < 2024, F.col("disconnection_date")
            ),
            "connection_status": F.lit("Active"),
        }
    )
    before_df, after_df = (
        disconnection_risk(df, equipment_df, 2024).drop("disconnected")
        for df in (connections_df, censored_df)
    )
    assert row_counts(before_df) == row_counts(after_df)


def test_fleet_forecast_is_within_one_percent_and_outperforms_naive_baseline(
    spark, data_dir
):
    result_pdf = queries.rental_fleet_forecast(spark, data_dir(0.1)).toPandas()
    assert set(result_pdf.groupby("class_key", dropna=False).size()) == {12}
    total_abs_error = (
        (result_pdf.forecast_lights - result_pdf.actual_lights).abs().sum()
    )
    assert total_abs_error < 0.01 * result_pdf.actual_lights.sum()

    last_observed_pdf = (
        connected_lights_by_month(spark, data_dir(0.1))
        .where("month_start = '2024-02-01'")
        .toPandas()
    )
    baseline_pdf = result_pdf.merge(last_observed_pdf, on="class_key")
    assert (
        total_abs_error
        < (baseline_pdf.lights - baseline_pdf.actual_lights).abs().sum() / 2
    )


def test_forecast_uses_only_history_and_is_clamped_at_zero(spark):
    series = {
        "growing": [10, 12, 14, 999, 0],
        "fading": [9, 6, 3, 999, 0],
        None: [-4, -4, -4, 999, 0],
    }
    rows = [
        (name, date(2024, month, 1), n)
        for name, counts in series.items()
        for month, n in enumerate(counts, 1)
    ]
    fleet_df = create_local_dataframe(
        spark, rows, "class_key string, month_start date, lights long"
    )
    forecast_df = forecast_fleet(fleet_df, date(2024, 4, 1))
    assert {
        (row.class_key, row.month_start.month): row.forecast_lights
        for row in forecast_df.collect()
    } == {
        ("growing", 4): 16,
        ("growing", 5): 18,
        **{(name, month): 0 for name in ("fading", None) for month in (4, 5)},
    }

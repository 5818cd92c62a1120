"""Scalability tests for query plans: predicate pushdown, no Cartesian products, and hot keys spread across tasks."""

from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from duskwatt.catalog import named_queries
from duskwatt.operators.joins import salted_join, collect_salts, splittable_join
from duskwatt.operators.marts import RENTAL, STREET
from duskwatt.operators.ordering import with_lead, with_row_number, with_preceding_sums
from duskwatt.operators.rates import connection_info
from duskwatt.plans.checks import CHECKS, count_failures
from duskwatt.plans.model import LightingModel
from duskwatt.reports.sql import PRORATED_RENTAL_KWH
from tests.compare import assert_matches_sql, row_counts
from tests.town import make_town_tables

# Thresholds scaled down so that a few thousand rows behave as billions would.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
NO_SKEW_JOIN_CONF = {"spark.sql.adaptive.skewJoin.enabled": "false"}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 60,000 rows, a third of which share one key."""
    key = F.when(F.col("id") % 3 == 0, "zzNOTAG").otherwise(
        F.concat(F.lit("zz"), F.floor(F.col("id") / 5))
    )
    return spark.range(0, 60_000, 1, 16).withColumn("equipment_id", key)


def largest_task_share(df) -> float:
    """Return the fraction of rows in the largest partition.

    Collects every column, because aggregating in Spark would prune most of them from the plan.
    """
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


def test_hot_key_is_split_when_joined_to_its_own_aggregate(lopsided, configure):
    configure(LARGE_DATA_CONF)
    totals_df = lopsided.groupBy("equipment_id").agg(F.sum("id").alias("total"))
    assert largest_task_share(lopsided.join(totals_df, "equipment_id")) > 1 / 3
    assert (
        largest_task_share(splittable_join(lopsided, totals_df, ["equipment_id"])) < 0.1
    )


def test_hot_key_is_split_in_consecutive_joins(lopsided, configure, plan_of):
    configure(LARGE_DATA_CONF)
    joined_df = lopsided
    for agg_expr in (F.min("id").alias("first"), F.max("id").alias("last")):
        joined_df = splittable_join(
            joined_df,
            lopsided.groupBy("equipment_id").agg(agg_expr),
            ["equipment_id"],
            "left",
        )
    assert len(joined_df.toArrow()) == 60_000
    assert plan_of(joined_df).split("== Initial Plan ==")[0].count("skew=true") == 2


def test_salted_join_spreads_hot_key_without_aqe_skew_join_and_matches_plain_join(
    lopsided, configure
):
    configure(LARGE_DATA_CONF | NO_SKEW_JOIN_CONF)
    df = lopsided.withColumn("id", F.nullif("id", F.lit(3)))
    totals_df = df.groupBy("equipment_id").agg(
        F.sum("id").alias("total"), collect_salts("id")
    )
    salted_df = salted_join(df, totals_df, ["equipment_id"], "id")
    assert largest_task_share(salted_df.select("equipment_id")) < 0.1
    assert row_counts(salted_df) == row_counts(
        df.join(totals_df, "equipment_id").select(salted_df.columns)
    )


def build_connection_info(keys_df):
    connections_df = keys_df.selectExpr(
        "*",
        "date_from_unix_date(int(id)) AS connection_date",
        "date(NULL) AS disconnection_date",
        "'Active' AS connection_status",
        "1 AS fixed_mult",
    )
    equipment_df = keys_df.select(
        "equipment_id", F.lit("YARD").alias("equip_class")
    ).distinct()
    return connection_info(
        connections_df,
        equipment_df,
        keys_df.selectExpr("*", "1 AS connect_seq", "'R1' AS rate1"),
    )


def test_connection_info_spreads_hot_equipment_id_across_tasks(lopsided, configure):
    configure(LARGE_DATA_CONF | NO_SKEW_JOIN_CONF)
    info_df = build_connection_info(
        lopsided.selectExpr("*", "string(id) AS location_id")
    )
    assert len(info_df.toArrow()) == 60_000
    assert largest_task_share(info_df) < 0.1


def test_connection_info_spreads_hot_equipment_id_at_single_location(
    lopsided, configure
):
    configure(LARGE_DATA_CONF)
    assert (
        largest_task_share(
            build_connection_info(
                lopsided.selectExpr("*", "reverse(equipment_id) AS location_id")
            )
        )
        < 0.1
    )


def test_mismatched_join_key_types_are_rejected(spark):
    with pytest.raises(TypeError, match="same type"):
        splittable_join(
            spark.range(1), spark.range(1).select(F.col("id").cast("int")), ["id"]
        )


def test_bucketed_ordering_matches_window_functions(lopsided):
    df = lopsided.where("id < 3000").withColumn(
        "equipment_id", F.nullif("equipment_id", F.lit("zz7"))
    )
    keys = ["equipment_id"]
    bucket = F.floor(F.col("id") / 64)
    window = Window.partitionBy("equipment_id").orderBy("id")
    cases = [
        (with_lead(df, keys, "id", bucket, "id", "x"), F.lead("id")),
        (with_row_number(df, keys, ["id"], "x"), F.row_number()),
        (
            with_preceding_sums(df, keys, ["id"], bucket, x=F.col("id")).withColumn(
                "x", F.expr("x + id")
            ),
            F.sum("id"),
        ),
    ]
    for bucketed_df, window_expr in cases:
        assert row_counts(bucketed_df) == row_counts(
            df.withColumn("x", window_expr.over(window))
        )


def test_prefix_and_month_filters_are_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(
        LightingModel.from_folder(spark, sample_dir).mart(RENTAL, 3), "formatted"
    )
    pushed_filters = [
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    ]
    assert (
        sum("StringStartsWith(equipment_id,zz)" in line for line in pushed_filters) == 4
    )
    assert any("EqualTo(month_num,3)" in line for line in pushed_filters)


def test_checks_scan_rate_history_once_and_count_only_failing_rows(
    spark, odd_dir, plan_of
):
    model = LightingModel.from_folder(spark, odd_dir)
    counts_df = count_failures(model, 3)
    scans = [
        line
        for line in plan_of(counts_df, "formatted").splitlines()
        if line.startswith("Location")
    ]
    assert sum("rate_history" in scan for scan in scans) == 1
    failure_counts = dict(counts_df.collect())
    for check in CHECKS:
        if check.name.startswith(RENTAL):
            assert (
                failure_counts[check.name] == check.failing_rows(model, 3).count() > 0
            )


def test_billing_orphans_scans_each_table_once(spark, odd_dir, plan_of):
    plan = plan_of(named_queries()["billing_orphans"](spark, odd_dir), "formatted")
    assert sum(line.startswith("Location") for line in plan.splitlines()) == 4


def test_street_mart_avoids_inventory_shuffle_and_prunes_unused_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        LightingModel.from_folder(spark, sample_dir).mart(STREET, 3), "formatted"
    )
    main_plan = plan.split("===== Subqueries =====")[0]
    assert "Exchange" not in main_plan
    assert "image_path" not in main_plan


def test_prorated_months_are_never_grouped_sorted_or_shuffled(
    spark, odd_dir, configure, plan_of
):
    configure(LARGE_DATA_CONF)
    plan = plan_of(named_queries()["prorated_rental_kwh"](spark, odd_dir))
    plan_after_explode = plan[: plan.index("Generate inline")]
    assert not any(
        operator in plan_after_explode
        for operator in ("Aggregate", "Sort", "Window", "Exchange")
    )


def test_prorated_kwh_sums_service_periods_per_key_across_almanac_gaps(
    spark, folder_of
):
    dates = [None, datetime(2023, 12, 31), datetime(2025, 1, 1), datetime(2024, 12, 31)]
    dates += [
        datetime(2024, month, day)
        for month in (1, 2, 3, 4, 5, 12)
        for day in (1, 15, 29)
    ]
    service_periods = [
        (
            location,
            "zz01",
            start,
            end,
            "Active",
            None if n % 7 == 0 else Decimal(n % 5 - 1),
        )
        for n, (start, end) in enumerate(product(dates, dates))
        for location in ("L1", f"few{n % 150}", f"own{n}")
    ]
    history = [(location, "zz01", 1, "R1000") for location, *_ in service_periods]
    darkness_rows = [
        (month, day, Decimal(400 + day) / 40)
        for month in (1, 5, 12)
        for day in range(1, 32, 2)
    ]
    folder = folder_of(
        **make_town_tables(
            billing_connections=service_periods,
            rate_history=history,
            darkness_daily=darkness_rows,
        )
    )
    assert_matches_sql(
        named_queries()["prorated_rental_kwh"](spark, folder),
        folder,
        PRORATED_RENTAL_KWH,
    )


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert "10, Partial" in plan_of(
        named_queries()["top_lights_per_substation"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "rental_monthly_kwh",
        "street_monthly_kwh",
        "overlapping_connections",
        "prorated_rental_kwh",
        "connected_lights_by_month",
        "substation_nightly_load",
        "colocated_lights",
    ],
)
def test_plan_has_no_cartesian_product_nested_loop_join_or_python_udf(
    spark, odd_dir, plan_of, name
):
    plan = plan_of(named_queries()[name](spark, odd_dir))
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )

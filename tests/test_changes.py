"""Tests for incrementally maintained tables, including out-of-order and replayed change batches."""

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from duskwatt.changes import sql
from duskwatt.changes.connections import ConnectionReplica
from duskwatt.changes.exports import (
    INVENTORY_TABLE,
    initialize_inventory,
    upsert_inventory,
)
from duskwatt.changes.live_mart import LiveRentalMart, late_corrections
from duskwatt.schemas import BILLING_CONNECTIONS, CONNECTION_CHANGES
from duskwatt.sources.partitioned import KeyedTable
from duskwatt.sources.tables import folder_sources, read_table, create_local_dataframe
from duskwatt.sources.warehouse import LIVE, QUARANTINE
from tests.compare import assert_matches_sql, row_counts
from tests.town import connection, light, make_town_tables


def make_change_log(spark, *changes):
    """Build a change log from (day of March, change type, connection) tuples, using the day as the change ID."""
    rows = [
        (day, op, datetime(2025, 3, day), datetime(2025, 4, 1), *values)
        for day, op, values in changes
    ]
    return create_local_dataframe(spark, rows, CONNECTION_CHANGES)


def test_replica_handles_out_of_order_and_replayed_batches(spark, warehouse, odd_dir):
    changes_df = read_table(spark, odd_dir, "connection_changes")
    replica = ConnectionReplica(warehouse)
    replica.start(read_table(spark, odd_dir, "billing_connections"))
    for batch_id in (2, 0, 2, 1):
        replica.apply(batch_id, changes_df.filter(F.col("change_id") % 3 == batch_id))
    assert_matches_sql(replica.read(), odd_dir, sql.MERGE_CONNECTION_CHANGES)
    assert row_counts(replica.set_aside.read()) == row_counts(
        changes_df.filter("location_id IS NULL OR equipment_id IS NULL")
    )


def test_stale_update_does_not_restore_deleted_connection(spark, warehouse):
    replica = ConnectionReplica(warehouse)
    replica.start(
        create_local_dataframe(
            spark, [connection("L1", "zz1")] * 2, BILLING_CONNECTIONS
        )
    )
    replica.apply(1, make_change_log(spark, (20, "delete", connection("l1 ", "ZZ1"))))
    ConnectionReplica(warehouse).apply(
        2, make_change_log(spark, (10, "update", connection("L1", "zz1")))
    )
    assert replica.read().isEmpty()


def test_batch_updates_stored_connections_without_rewriting_unaffected_files(
    spark, warehouse
):
    replica = ConnectionReplica(warehouse)
    replica.start(
        create_local_dataframe(
            spark, [connection(f"L{n}", "zz1") for n in range(200)], BILLING_CONNECTIONS
        ),
        buckets=16,
    )
    file_snapshots = [set(replica.read().inputFiles())]
    batch_df = make_change_log(
        spark,
        (5, "delete", connection("L1", "zz1")),
        (6, "update", connection("L2", "zz1", lights=7)),
    )
    for _ in range(2):
        replica.apply(1, batch_df)
        file_snapshots.append(set(replica.read().inputFiles()))
    totals_df = spark.newSession().sql(
        f"SELECT count(*), sum(consumption) FROM {warehouse.sql_name(LIVE, 'connections')}"
    )
    assert totals_df.first() == (199, 205)
    assert warehouse.read(LIVE, "connections").schema == BILLING_CONNECTIONS
    assert len(file_snapshots[0] & file_snapshots[1]) >= 14
    assert file_snapshots[1] == file_snapshots[2]


def test_placeholder_tag_change_recomputes_other_locations_only_if_rate_changes(
    spark, warehouse, folder_of, monkeypatch
):
    untagged = [connection(f"N{n}", "zzNOTAG") for n in range(20)]
    history = [
        (f"N{n}", "zzNOTAG", n, "R250" if n == 19 else "R039") for n in range(20)
    ]
    sources = folder_sources(
        spark,
        folder_of(
            **make_town_tables(billing_connections=untagged, rate_history=history)
        ),
    )
    mart = LiveRentalMart(warehouse, sources, month=3)
    original_replace = KeyedTable.replace
    replace_calls = []
    mart.start(buckets=8)

    def spy_replace(table, updates, rows):
        replace_calls.append((updates.rows.count(), len(updates.parts)))
        original_replace(table, updates, rows)

    def get_estimates():
        return row_counts(
            warehouse.read(LIVE, "rental_mart_03")
            .filter("EquipmentID = 'zzNOTAG'")
            .select("Rate1", "KWH")
        )

    monkeypatch.setattr(KeyedTable, "replace", spy_replace)
    mart.apply(
        1, make_change_log(spark, (5, "update", connection("N3", "zzNOTAG", lights=2)))
    )
    assert (replace_calls[-1], get_estimates()) == (
        (1, 1),
        {("R250", "93"): 19, ("R250", "186"): 1},
    )
    mart.apply(2, make_change_log(spark, (6, "delete", connection("N19", "zzNOTAG"))))
    assert (replace_calls[-1], get_estimates()) == (
        (20, 1),
        {("R039", "15"): 18, ("R039", "29"): 1},
    )


def test_change_at_one_location_updates_rate_at_another(spark, warehouse, folder_of):
    mart = LiveRentalMart(
        warehouse, folder_sources(spark, folder_of(**make_town_tables())), month=3
    )
    mart.start()
    before = row_counts(mart.read().select("LocationID", "Rate1", "KWH"))
    disconnected = connection("L4", "zz03", "Disconnected")
    reconnected = connection("L0", "zz02")
    batch_df = make_change_log(
        spark, (5, "update", disconnected), (6, "update", reconnected)
    )
    for _ in range(2):
        mart.apply(1, batch_df)
        after = row_counts(mart.read().select("LocationID", "Rate1", "KWH"))
        assert before - after == Counter(
            [("L2", "R039", "15"), ("L3", "R150", "56"), ("L4", "R150", "56")]
        )
        assert after - before == Counter(
            [("L0", "R1000", "373"), ("L2", "R1000", "373"), ("L3", "R039", "15")]
        )


def test_late_arriving_change_produces_corrections_for_all_affected_locations(
    spark, folder_of
):
    pre_run_change = (5, "update", connection("L4", "zz03", "Disconnected"))
    post_run_change = (20, "delete", connection("L1", "zz01"))
    sources = folder_sources(spark, folder_of(**make_town_tables()))
    changes_df = make_change_log(spark, pre_run_change, post_run_change)
    corrections_df = late_corrections(sources, changes_df, run_at=datetime(2025, 3, 10))
    assert sorted(
        corrections_df.select("action", "LocationID", "KWH", "copies").collect()
    ) == [
        ("add", "L3", "15", 1),
        ("withdraw", "L3", "56", 1),
        ("withdraw", "L4", "56", 1),
    ]


def test_upsert_inventory_is_idempotent_and_quarantines_invalid_ids(
    spark, warehouse, folder_of
):
    input_dir = folder_of(
        street_lights=[
            light(1),
            light(2, tag=""),
            light(3),
            light(4),
            light(4),
            light(None),
        ],
        street_lights_prior=[
            light(2, tag=None),
            light(3, watts=None),
            light(4),
            light(None),
        ],
    )
    incoming_df = read_table(spark, input_dir, "street_lights_prior").withColumn(
        "line_id", F.col("object_id_1")
    )
    initialize_inventory(warehouse, read_table(spark, input_dir, "street_lights"))
    merged_df = upsert_inventory(warehouse, incoming_df).read()
    outcomes = dict(merged_df.select("object_id_1", "outcome").collect())
    assert outcomes == {1: "kept", 2: "unchanged", 3: "updated", 4: "inserted"}
    assert row_counts(
        upsert_inventory(warehouse, incoming_df).read().drop("outcome")
    ) == row_counts(merged_df.drop("outcome"))
    assert warehouse.read(QUARANTINE, f"{INVENTORY_TABLE}_start").count() == 3
    assert warehouse.read(QUARANTINE, INVENTORY_TABLE).count() == 1

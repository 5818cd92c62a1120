"""Tests for streaming jobs across micro-batches: late data, duplicates and crash recovery."""

from collections import Counter
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from duskwatt.plans.model import LightingModel
from duskwatt.schemas import TABLES
from duskwatt.sources.partitioned import KeyedTable
from duskwatt.sources.tables import read_table
from duskwatt.streaming import billing, inventory
from duskwatt.streaming.runner import replay, read_parquet_stream
from tests.compare import row_counts
from tests.town import connection, light, make_town_tables


@pytest.fixture
def inbox(spark, tmp_path, folder_of):
    """Return a factory that takes a table name and returns its stream and a function to append input rows."""

    def open_stream(table):
        path = tmp_path / "inbox"
        path.mkdir()

        def append_rows(*rows):
            read_table(spark, folder_of(**{table: rows}), table).write.mode(
                "append"
            ).parquet(str(path))

        return read_parquet_stream(spark, str(path), TABLES[table]), append_rows

    return open_stream


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Return a runner that fails a job after a batch is written to the sink but before the checkpoint commit."""

    def run(job):
        original_merge = KeyedTable.merge

        def merge_then_fail(*args):
            original_merge(*args)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(KeyedTable, "merge", merge_then_fail)
            job.catch_up()

    return run


def change(
    change_id, changed_at, change_type="update", posted_at=None, status="Active"
):
    return (
        change_id,
        change_type,
        changed_at,
        posted_at or changed_at,
        *connection("L1", "zz1", status),
    )


def at(hour, minute=0):
    return datetime(2025, 4, 1, hour, minute)


def test_feeder_totals_update_per_batch_and_are_idempotent_on_replay(
    spark, warehouse, folder_of, inbox, crash_after_writing
):
    stream, append_rows = inbox("street_lights")
    march_darkness = LightingModel.from_folder(
        spark, folder_of(**make_town_tables())
    ).darkness(3)
    job = inventory.track_feeder_load(warehouse, stream, march_darkness)
    append_rows(light(1), light(2, circuit=None, watts=None))
    job.catch_up()
    assert row_counts(job.read()) == Counter(
        [("21", "b4", 1, 0, 37), (None, None, 1, 1, 0)]
    )

    append_rows(light(3, circuit=None))
    crash_after_writing(job)
    job.catch_up()
    assert row_counts(job.read()) == Counter(
        [("21", "b4", 1, 0, 37), (None, None, 2, 1, 37)]
    )


def test_out_of_order_change_does_not_overwrite_newer_state(
    warehouse, inbox, crash_after_writing
):
    stream, append_rows = inbox("connection_changes")
    job = billing.track_connection_state(warehouse, stream)
    append_rows(change(2, at(9), "delete"))
    crash_after_writing(job)
    append_rows(change(3, at(8)))
    job.catch_up()
    assert job.read().select("change_id", "state").collect() == [(2, "deleted")]

    append_rows(change(4, at(9), status="Pending"))
    job.catch_up()
    assert job.read().select("change_id", "state").collect() == [(4, "inactive")]


def test_current_rate_updates_only_from_newer_rows_at_active_locations(
    spark, warehouse, folder_of, inbox
):
    stream, append_rows = inbox("rate_history")
    connections = LightingModel.from_folder(
        spark, folder_of(**make_town_tables())
    ).staged("connections")
    batches = [
        ([("L2", "zz02", 2, "R150"), ("L0", "zz02", 9, "R1000")], "R150"),
        ([("L2", "zz02", 1, "R039"), (None, "zz02", 9, "R1000")], "R150"),
        ([("l2 ", "ZZ02", 3, None)], None),
    ]
    for rows, expected_rate in batches:
        append_rows(*rows)
        job = billing.track_current_rates(warehouse, stream, connections)
        job.catch_up()
        assert job.read().select("equipment_key", "rate1").collect() == [
            ("zz02", expected_rate)
        ]


def test_daily_counts_include_late_rows_and_ignore_duplicates(warehouse, inbox):
    stream, append_rows = inbox("connection_changes")
    job = billing.track_daily_changes(warehouse, stream)
    on_time_change = change(1, at(5), posted_at=at(6))
    append_rows(on_time_change)
    job.catch_up()
    assert job.read().collect() == [(date(2025, 4, 1), "update", 1, 0, 0)]

    append_rows(on_time_change, change(2, at(6), posted_at=datetime(2026, 1, 1)))
    job.catch_up()
    assert job.read().collect() == [(date(2025, 4, 1), "update", 2, 1, 1)]


def test_late_change_merges_two_bursts(warehouse, inbox):
    stream, append_rows = inbox("connection_changes")
    job = billing.track_change_bursts(warehouse, stream)
    append_rows(change(1, at(9, 10)), change(2, at(10, 10), "delete"))
    job.catch_up()
    assert job.read().count() == 2

    append_rows(change(3, at(9, 40)), change(1, at(9, 10)))
    job.catch_up()
    assert job.read().collect() == [("l1", at(9, 10), at(10, 10), 3, 1)]


def test_batch_does_not_rewrite_bursts_for_other_days(warehouse, inbox):
    stream, append_rows = inbox("connection_changes")
    job = billing.track_change_bursts(warehouse, stream)
    append_rows(*(change(day, datetime(2025, 4, day)) for day in range(1, 6)))
    job.catch_up()
    original_files = set(job.read().inputFiles())

    append_rows(change(9, at(9)))
    job.catch_up()
    assert (
        len(original_files),
        len(original_files - set(job.read().inputFiles())),
        job.read().count(),
    ) == (5, 1, 6)


def test_export_lines_are_appended_once_with_rejection_reasons(warehouse, inbox):
    stream, append_rows = inbox("light_export_lines")
    # The second line is deliberately truncated, and the third has far too many fields.
    for line_no, text in ((2, "7" + "," * 19), (3, "7,"), (4, "," * 30_000)):
        append_rows((line_no, "a.csv", line_no, text))
        inventory.ingest_lines(warehouse, stream).catch_up()
    ingested_df = inventory.ingest_lines(warehouse, stream).read().orderBy("line_no")
    assert ingested_df.select("verdict", "line_text", "reason").collect() == [
        ("accepted", None, None),
        ("rejected", "7,", "the line does not have 20 fields"),
        ("rejected", "," * 30_000, "the line does not have 20 fields"),
    ]


def test_starting_stream_preserves_session_config(spark, warehouse, inbox):
    original_conf = spark.conf.getAll
    billing.track_daily_changes(warehouse, inbox("connection_changes")[0]).catch_up()
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("partitions", [None, 2])
def test_replay_uses_one_state_store_per_core_unless_shuffle_partitions_is_set(
    spark, warehouse, folder_of, configure, tmp_path, partitions
):
    conf_key = "spark.sql.shuffle.partitions"
    configure({conf_key: partitions or 1})
    if not partitions:
        spark.conf.unset(conf_key)
    changes = read_table(
        spark, folder_of(connection_changes=[change(1, at(5))]), "connection_changes"
    )
    assert replay(changes, partial(billing.track_daily_changes, warehouse)).count() == 1
    state_stores = list(tmp_path.glob("warehouse/**/state/0/[0-9]*"))
    assert len(state_stores) == (partitions or spark.sparkContext.defaultParallelism)
    assert spark.conf.get(conf_key, None) == (partitions and str(partitions))

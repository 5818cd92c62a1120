"""Tests for table storage, versioning and the scratch directory."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from duskwatt.sources import partitioned
from duskwatt.sources.folders import Folder
from duskwatt.sources.partitioned import KeyedTable, PartitionedTable
from duskwatt.sources.scratch import materialize, scratch_path
from duskwatt.sources.tables import create_local_dataframe
from duskwatt.sources.warehouse import ARCHIVE, RAW, STAGING, Warehouse, drafting
from tests.compare import row_counts


def numbers(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_failed_write_preserves_existing_rows_and_leaves_no_orphan_files(
    spark, warehouse
):
    table = warehouse.table(RAW, "numbers")
    table.recreate(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace_rows(
            spark.range(0, 100, 1, 4).filter(F.assert_true(F.col("id") < 90).isNull())
        )
    assert numbers(table.read()) == [0, 1, 2]
    assert table.folder.superseded() == []


def test_draft_is_invisible_until_published_and_discarded_otherwise(spark, warehouse):
    published_table = warehouse.table(RAW, "kept")
    unpublished_table = warehouse.table(RAW, "dropped")
    published_table.recreate(spark.range(1))
    with drafting() as write:
        draft = write(published_table, spark.range(5))
        write(unpublished_table, spark.range(5))
        assert (published_table.read().count(), draft.row_count) == (1, 5)
        draft.publish()
    assert published_table.read().count() == 5
    assert (unpublished_table.exists, unpublished_table.folder.names()) == (False, [])


def test_reader_keeps_snapshot_when_table_is_overwritten(spark, warehouse):
    table = warehouse.table(RAW, "numbers")
    table.recreate(spark.range(2))
    snapshot_df = table.read()
    table.replace_rows(snapshot_df.select((F.col("id") + 10).alias("id")))
    assert (numbers(snapshot_df), numbers(table.read())) == ([0, 1], [10, 11])
    assert len(table.folder.superseded()) == 1


def test_added_column_persists_across_setup_and_reloads_without_changing_views(
    spark, warehouse
):
    table = warehouse.table(RAW, "numbers").ensure(spark.range(0).schema)
    table.replace_rows(spark.range(1))
    warehouse.publish_view(STAGING, "numbers", f"SELECT id FROM {table.name}")
    with_note_df = spark.range(5, 6).withColumn("note", F.lit("new"))
    with pytest.raises(ValueError, match="no column note"):
        table.replace_rows(with_note_df)

    for _ in range(2):
        table.add_column("note", StringType())
    assert table.ensure(spark.range(0).schema).read().collect() == [(0, None)]
    table.replace_rows(spark.range(1, 2))
    assert table.read().collect() == [(1, None)]
    table.replace_rows(with_note_df)
    assert table.read().collect() == [(5, "new")]
    assert warehouse.read(STAGING, "numbers").collect() == [(5,)]


def test_recreate_replaces_schema(spark, warehouse):
    table = warehouse.table(" marts ", "numbers")
    table.recreate(spark.range(1))
    table.recreate(create_local_dataframe(spark, [("a",)], "`Account Number` string"))
    assert spark.table(f"{warehouse.prefix}marts.numbers").columns == ["Account Number"]


def test_new_catalog_discovers_existing_table(spark, tmp_path):
    root = str(tmp_path / "it's a warehouse")
    table = Warehouse(spark, root, "first_").table(RAW, "numbers")
    table.recreate(spark.range(1))
    table.add_column("note", StringType())
    table.draft(spark.range(9))
    for prefix in ("first_", "second_"):
        assert Warehouse(spark, root, prefix).table(
            RAW, "numbers"
        ).read().collect() == [(0, None)]


def test_rejects_table_owned_by_another_warehouse(spark, warehouse, tmp_path):
    warehouse.table(RAW, "numbers").recreate(spark.range(1))
    with pytest.raises(ValueError, match="belongs to something else"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.prefix).table(
            RAW, "numbers"
        )


def test_overwriting_partition_with_no_rows_clears_it(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), spark.range(0).schema)
    table.replace_parts(spark.range(6), F.col("id") % 3)
    table.replace_parts(spark.range(9, 10), F.col("id") % 3, parts=[0, 1])
    assert (table.parts(), numbers(table.read())) == ([0, 2], [2, 5, 9])


@pytest.mark.parametrize("broadcast_limit", [2**20, 0])
def test_upsert_replaces_by_key_and_rewrites_only_affected_buckets(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(partitioned, "MAX_BROADCAST_KEY_BYTES", broadcast_limit)
    schema = StructType.fromDDL("name string, value int")
    rows = {name: 0 for name in [None, *"abcdefghijklmnopqrstuvwxyz"]}
    KeyedTable(spark, str(tmp_path), schema, ["name"], buckets=8).overwrite(
        create_local_dataframe(spark, rows.items(), schema)
    )

    reopened = KeyedTable(spark, str(tmp_path), schema, ["name"], buckets=3)
    original_files = set(reopened.read().inputFiles())
    for update in ({None: 1}, {"a": 2, "new": 3}, {"a": 4}):
        reopened.upsert(create_local_dataframe(spark, update.items(), schema))
        rows |= update
    assert row_counts(reopened.read()) == Counter(rows.items())
    assert (
        len(original_files & set(reopened.read().inputFiles()))
        >= len(original_files) - 3
    )


def test_bucket_count_grows_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitioned, "BUCKET_BYTES", 10_000)
    table = KeyedTable(spark, str(tmp_path), spark.range(0).schema, ["id"])
    table.upsert(spark.range(10))
    assert table.parts() == [0]
    table.upsert(spark.range(20_000))
    KeyedTable(spark, str(tmp_path), table.schema, ["id"]).upsert(
        spark.range(19_999, 20_001)
    )
    assert len(table.parts()) > 4
    assert numbers(table.read()) == list(range(20_001))


def test_failed_rebucketing_preserves_bucket_assignments(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), spark.range(0).schema, ["id"], buckets=2)
    table.overwrite(spark.range(20))
    with pytest.raises(PySparkException):
        table.overwrite(
            spark.range(20).filter("assert_true(id < 5) IS NULL"), buckets=50
        )
    table.upsert(spark.range(3))
    assert (table.parts(), numbers(table.read())) == ([0, 1], list(range(20)))


def test_long_running_writer_retains_only_its_last_two_versions(spark, tmp_path):
    PartitionedTable(spark, str(tmp_path), spark.range(0).schema).replace_part(
        0, spark.range(1)
    )
    table = PartitionedTable(spark, str(tmp_path), spark.range(0).schema)
    for size in range(2, 6):
        table.replace_part(0, spark.range(size))
    assert Counter(name.split("-")[0] for name in table.folder.own_children) == {
        "data": 2,
        "version": 2,
    }
    assert len(table.folder.superseded()) == len(table.folder.earlier_versions()) == 2
    assert numbers(table.read()) == [0, 1, 2, 3, 4]


def test_open_tables_registers_all_stored_tables_for_sql(spark, warehouse):
    warehouse.table(RAW, "whole").recreate(spark.range(1))
    PartitionedTable(
        spark, warehouse.path(ARCHIVE, "parted"), spark.range(0).schema
    ).replace_part(3, spark.range(2))
    prefix = f"{warehouse.prefix}later_"
    Warehouse(spark, warehouse.root, prefix).open_tables()
    assert numbers(
        spark.sql(f"TABLE {prefix}raw.whole UNION ALL TABLE {prefix}archive_parted")
    ) == [0, 0, 1]


def test_folder_deletes_only_paths_it_created(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    with pytest.raises(ValueError, match="not made by this run"):
        Folder(spark, str(tmp_path)).remove_own_child("precious")
    assert (tmp_path / "precious").exists()


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert all(
        Path(urlparse(file).path).is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for file in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")

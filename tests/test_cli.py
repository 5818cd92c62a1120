"""End-to-end CLI tests, from a billing database and CSV files to the importer file."""

import csv
import json
from datetime import datetime
from pathlib import Path

import pytest

from duskwatt import cli
from duskwatt.changes.exports import INVENTORY_TABLE
from duskwatt.schemas import INVENTORY, SEEDS
from duskwatt.sources.csv_files import csv_seeds, write_csv
from duskwatt.sources.tables import folder_sources, read_table
from duskwatt.sources.warehouse import LIVE, RAW, STAGING
from tests.compare import row_counts
from tests.town import ESTIMATED_CONNECTIONS, connection, light, make_town_tables


@pytest.fixture
def run(spark, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda: spark)

    def run_command(command, *args):
        warehouse_args = [
            "--warehouse",
            warehouse.root,
            "--schema-prefix",
            warehouse.prefix,
        ]
        needs_warehouse = command not in ("query", "replicate", "almanac")
        return cli.main(
            [command, *(warehouse_args if needs_warehouse else []), *map(str, args)]
        )

    return run_command


def test_steps_run_individually_and_failed_check_sets_exit_code(
    run, warehouse, folder_of, tmp_path, capsys
):
    folder = folder_of(**make_town_tables(street_lights=[light(1)]))
    assert run("sync", "--data", folder) == 0
    assert run("seed", "--data", folder) == 0
    assert run("check", "--month", 3, "--only", "street") == 1
    assert run("build", "--month", 3, "--only", "street") == 1
    assert run("build", "--month", 3, "--only", "street", "--skip-checks") == 0
    assert run("archive", "--only", "street") == 0
    assert (
        run("sql", f"SELECT count(*) * 1001 FROM {warehouse.prefix}marts.street_mart")
        == 0
    )
    assert "9009" in capsys.readouterr().out
    assert run("failures", "street_grain", "--out", tmp_path / "failures") == 0
    assert sorted(
        warehouse.spark.read.parquet(str(tmp_path / "failures")).collect()
    ) == [(1, 2, 2), (1, 3, 2)]


def test_carry_option_adds_column_to_raw_but_not_staging(run, warehouse, folder_of):
    folder = folder_of(**make_town_tables())
    assert run("sync", "--data", folder) == 0
    assert (
        run(
            "refresh",
            "--data",
            folder,
            "--month",
            3,
            "--carry",
            "connections",
            "at",
            "hour(connection_date)",
        )
        == 0
    )
    assert warehouse.read(RAW, "connections").select("at").distinct().collect() == [
        (9,)
    ]
    assert "at" not in warehouse.read(STAGING, "connections").columns


def test_seed_accepts_file_and_column_aliases(
    spark, run, warehouse, folder_of, tmp_path
):
    sources = folder_sources(spark, folder_of(**make_town_tables()))
    for name in SEEDS:
        seed_path = tmp_path / "seeds" / f"{name.replace('street_lights', 'map')}.csv"
        write_csv(
            sources(name).withColumnRenamed("tag_number", "Painted No"), str(seed_path)
        )
    alias_args = [
        "--called",
        "street_lights",
        "map",
        "--called",
        "tag_number",
        "Painted No",
    ]
    assert run("seed", "--seeds", tmp_path / "seeds", *alias_args) == 0
    assert warehouse.read(RAW, "street_lights").filter("tag_number = 'A1'").count() == 1


def test_computed_almanac_loads_as_seed(spark, run, tmp_path):
    assert run("almanac", "--latitude", 45, "--seeds", tmp_path) == 0
    assert len(csv_seeds(spark, str(tmp_path))("darkness_daily").collect()) == 365


def test_export_file_is_merged_and_superseded_data_is_listed(
    run, warehouse, folder_of, tmp_path, capsys
):
    export_path = tmp_path / "lights.csv"
    # The last line is intentionally truncated.
    export_path.write_text(
        "\n".join([",".join(INVENTORY.names), "1" + "," * 19, "99" + "," * 19, "5,"])
    )
    assert run("seed", "--data", folder_of(**make_town_tables())) == 0
    assert run("ingest", export_path, "--merge", "--identify", "march") == 0
    assert (
        warehouse.read(LIVE, "keyed_export")
        .select("light_key")
        .dropna()
        .distinct()
        .count()
        == 2
    )
    inventory_df = warehouse.table(LIVE, INVENTORY_TABLE).read()
    assert row_counts(inventory_df.select("outcome")) == {
        ("kept",): 9,
        ("updated",): 1,
        ("inserted",): 1,
    }

    assert run("superseded") == 0
    superseded_paths = tuple(capsys.readouterr().out.splitlines())
    assert any(INVENTORY_TABLE in path for path in superseded_paths)
    assert not any(
        Path(file).parent.name in path
        for file in inventory_df.inputFiles()
        for path in superseded_paths
    )


def test_follow_and_stream_consume_change_log(
    spark, run, warehouse, folder_of, tmp_path
):
    event_ts = datetime(2025, 3, 9)
    folder = folder_of(
        **make_town_tables(
            connection_changes=[
                (1, "delete", event_ts, event_ts, *connection("L1", "zz01"))
            ]
        )
    )
    inbox = tmp_path / "inbox"
    read_table(spark, folder, "connection_changes").write.parquet(str(inbox))
    assert (
        run(
            "follow",
            "rental_mart",
            "--start",
            "--month",
            3,
            "--data",
            folder,
            "--log",
            inbox,
        )
        == 0
    )
    assert (
        warehouse.read(LIVE, "rental_mart_03").count() == len(ESTIMATED_CONNECTIONS) - 1
    )

    assert (
        run(
            "stream", "connection_state", "--inbox", inbox, "--out", tmp_path / "states"
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "states")).select("state").collect() == [
        ("deleted",)
    ]


def test_rejected_load_sets_exit_code(run, empty_dir):
    assert run("sync", "--data", empty_dir) == 1


def test_invalid_month_is_usage_error(run):
    with pytest.raises(SystemExit) as exc_info:
        run("build", "--month", 13)
    assert exc_info.value.code == 2


def test_named_queries_can_be_listed_and_run(spark, run, folder_of, tmp_path, capsys):
    assert cli.main(["queries"]) == 0
    assert "feeder_monthly_load" in capsys.readouterr().out
    assert (
        run(
            "query",
            "darkness_monthly",
            "--data",
            folder_of(**make_town_tables()),
            "--out",
            tmp_path / "result",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2
    with pytest.raises(SystemExit, match="does not depend on month"):
        run("query", "darkness_monthly", "--data", tmp_path, "--month", 3)


def test_named_query_leaves_no_schemas_in_catalog(spark, run, folder_of):
    schemas_before = row_counts(spark.sql("SHOW SCHEMAS"))
    assert (
        run(
            "query",
            "street_mart",
            "--data",
            folder_of(**make_town_tables()),
            "--month",
            2,
        )
        == 0
    )
    assert row_counts(spark.sql("SHOW SCHEMAS")) <= schemas_before

"""Tests for CSV ingestion and export. The malformed files and lines are synthetic."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from duskwatt.changes.exports import EXPORT_TABLE, ingest_export
from duskwatt.operators.marts import RENTAL
from duskwatt.plans.delivery import (
    export_importer_file,
    mart_schema,
    read_importer_file,
)
from duskwatt.schemas import EXPORT_LINES, INVENTORY, INVENTORY_WIDTHS
from duskwatt.sources.csv_files import read_csv, write_csv
from duskwatt.sources.export_lines import validate_lines, read_export_files
from duskwatt.sources.tables import create_local_dataframe
from duskwatt.sources.warehouse import QUARANTINE
from tests.compare import row_counts
from tests.odd_tables import TEXTS, csv_line

HEADER = "month_num,day_num,darkness_hours"


def inventory_csv_line(**fields: str) -> str:
    return csv_line(fields.get(name) for name in INVENTORY.names)


def make_export_lines(spark, lines):
    numbered_lines = enumerate([csv_line(INVENTORY.names), *lines], 1)
    return create_local_dataframe(
        spark,
        [(number, "lights.csv", number, line) for number, line in numbered_lines],
        EXPORT_LINES,
    )


def test_csv_round_trip_preserves_text_except_empty_becomes_null(spark, tmp_path):
    texts = [*TEXTS, '"', '""', "a\r\nb", "\r", '\\"', None]
    df = create_local_dataframe(
        spark,
        [(text, index, text) for index, text in enumerate(texts)],
        "a string, n int, b string",
    )
    write_csv(df, str(tmp_path / "texts"))
    expected = Counter(
        (text or None, index, text or None) for index, text in enumerate(texts)
    )
    assert row_counts(read_csv(spark, str(tmp_path / "texts"), df.schema)) == expected


def test_importer_file_has_exact_content_and_replaced_file_is_archived(spark, tmp_path):
    def make_mart(*values):
        return create_local_dataframe(spark, [values], mart_schema(RENTAL))

    february_path = export_importer_file(
        make_mart(*"abcdefgh"), str(tmp_path), RENTAL, 2
    )
    export_importer_file(make_mart(*"abcdefgh"), str(tmp_path), RENTAL, 3)
    row = (
        "007",
        "2020-01-15",
        "1900-01-01",
        "zz1  ",
        None,
        'Façade, 30" arm',
        "250",
        "186",
    )
    march_path = export_importer_file(
        make_mart(*row), str(tmp_path), RENTAL, 3, parts=1
    )

    assert [
        file.read_text(encoding="utf-8") for file in Path(march_path).glob("*.csv")
    ] == [
        "LocationID,ConnectionDate,DisConnectionDate,EquipmentID,Rate1,EquipClass,Wattage,KWH\n"
        '007,2020-01-15,1900-01-01,zz1  ,,"Façade, 30"" arm",250,186\n'
    ]
    (replaced_path,) = tmp_path.glob("_replaced/*/rental_03.csv")
    for previous_path in (february_path, str(replaced_path)):
        assert read_importer_file(spark, previous_path, RENTAL).collect() == [
            tuple("abcdefgh")
        ]


def test_failed_export_preserves_previous_export(spark, tmp_path):
    mart_df = spark.range(3).select(
        *(F.col("id").cast("string").alias(name) for name in mart_schema(RENTAL).names)
    )
    path = export_importer_file(mart_df, str(tmp_path), RENTAL, 3)
    with pytest.raises(PySparkException):
        export_importer_file(
            mart_df.filter("assert_true(KWH != '2') IS NULL"), str(tmp_path), RENTAL, 3
        )
    assert row_counts(read_importer_file(spark, path, RENTAL)) == row_counts(mart_df)
    assert [child.name for child in tmp_path.iterdir()] == ["rental_03.csv"]


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    files = {
        "a.csv": [f"é{number}" for number in range(500)],
        "b.csv": ["head", "", " tail "],
        "c.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    expected = [
        (name, number, line)
        for name, lines in files.items()
        for number, line in enumerate(lines, 1)
    ]
    lines_df = read_export_files(spark, str(tmp_path))
    assert lines_df.schema.simpleString() == EXPORT_LINES.simpleString()
    assert sorted(lines_df.collect()) == [
        (line_id, *fields) for line_id, fields in enumerate(expected, 1)
    ]


def test_each_invalid_line_gets_rejection_reason(spark):
    reasons_by_line = {
        inventory_csv_line(
            object_id_1="+7",
            kwh_hr="-.5e-1",
            date_installed="2024-02-29",
            circuit="é" * 16,
            street="NULL",
        ): None,
        inventory_csv_line(): None,
        "": "the line is empty",
        inventory_csv_line() + ",": "the line does not have 20 fields",
        "1,2": "the line does not have 20 fields",
        "," * 30_000: "the line does not have 20 fields",
        inventory_csv_line(
            **{name: "," * width for name, width in INVENTORY_WIDTHS.items()}
        ): None,
        inventory_csv_line(object_id="9" * 19): "object_id is not a valid bigint",
        inventory_csv_line(wattage="150 W"): "wattage is not a valid int",
        inventory_csv_line(wattage=" 150"): "wattage is not a valid int",
        inventory_csv_line(lumens="12\n"): "lumens is not a valid int",
        inventory_csv_line(latitude="1e999"): "latitude is not a valid double",
        inventory_csv_line(kwh_hr="NaN"): "kwh_hr is not a valid double",
        inventory_csv_line(
            date_installed="2023-02-29"
        ): "date_installed is not a valid date",
        inventory_csv_line(
            date_installed="2023-2-1"
        ): "date_installed is not a valid date",
        inventory_csv_line(
            circuit="x" * 16 + " "
        ): "circuit is longer than 16 characters",
    }
    assert [
        row.reason
        for row in validate_lines(make_export_lines(spark, reasons_by_line)).collect()
    ] == list(reasons_by_line.values())


def test_unicode_noncharacters_do_not_truncate_line(spark):
    text = "\uffff\ufffeb\ufffea\ufffe" + "\uffff" * 10
    assert validate_lines(
        make_export_lines(spark, [inventory_csv_line(tag_number=text)])
    ).select("tag_number", "reason").first() == (text, None)


def test_repeated_ingest_overwrites_accepted_and_quarantined_rows(spark, warehouse):
    ingest_export(
        warehouse,
        make_export_lines(spark, [inventory_csv_line(object_id_1="1"), "1,2"]),
    )
    assert warehouse.read(QUARANTINE, EXPORT_TABLE).collect() == [
        (3, "lights.csv", 3, "1,2", "the line does not have 20 fields")
    ]
    accepted_table = ingest_export(
        warehouse,
        make_export_lines(
            spark, [inventory_csv_line(object_id_1="2", street=' a, "b" ')]
        ),
    )
    assert accepted_table.read().select("object_id_1", "street").collect() == [
        (2, ' a, "b" ')
    ]
    assert warehouse.read(QUARANTINE, EXPORT_TABLE).isEmpty()

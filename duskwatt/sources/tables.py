"""Read input tables from a data folder and create small result DataFrames."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duskwatt import schemas
from duskwatt.rules import DEFAULT_RULES, Rules

# Reads an input of the monthly run by name: one of the three billing tables or the three `schemas.SEEDS`.
Sources = Callable[[str], DataFrame]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, a file or a folder of files, with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_lighting(
    spark: SparkSession, data_dir: str, name: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Read a billing table filtered to lighting rows, keeping all columns unchanged."""
    return read_table(spark, data_dir, name).where(rules.is_light())


def folder_sources(
    spark: SparkSession, data_dir: str, inventory_table: str = "street_lights"
) -> Sources:
    """Return a reader for the monthly run's inputs in `data_dir`, using `inventory_table` as the map export."""

    def read_source(name: str) -> DataFrame:
        df = read_table(
            spark, data_dir, inventory_table if name == "street_lights" else name
        )
        return (
            df.toDF(*schemas.RATE_WATTAGE_FILE.names) if name == "rate_wattage" else df
        )

    return read_source


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a job status, via Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def estimated_bytes(df: DataFrame) -> int | None:
    """Return the planner's size estimate in bytes, or None if unknown. For a scan, this is the total file size."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return size if size < 2**55 else None

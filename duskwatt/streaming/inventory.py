"""Streaming jobs for light inventory data from the GIS."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskwatt.operators.estimates import filter_subtype
from duskwatt.operators.staging import stage
from duskwatt.reports.network import FEEDER_KEYS, feeder_totals
from duskwatt.rules import DEFAULT_RULES, Rules
from duskwatt.sources.export_lines import ACCEPTED, REJECTED, validate_lines
from duskwatt.sources.folders import Folder
from duskwatt.sources.tables import create_local_dataframe
from duskwatt.sources.warehouse import LIVE, Warehouse
from duskwatt.streaming.runner import StreamJob, upsert_aggregate


def ingest_lines(warehouse: Warehouse, lines: DataFrame) -> StreamJob:
    """Validate and append export lines, partitioned into typed rows (`verdict=accepted`) and quarantined rows.

    Both are written through one file sink, whose metadata log commits them atomically and exactly once.
    """
    spark, name = warehouse.spark, "light_export"
    validated_lines = validate_lines(lines)
    folder = Folder(spark, warehouse.path(LIVE, name))
    writer = (
        validated_lines.writeStream.format("parquet")
        .partitionBy("verdict")
        .option("path", folder.path)
    )

    def read_output() -> DataFrame:
        if not folder.names():
            return create_local_dataframe(spark, [], validated_lines.schema)
        return spark.read.schema(validated_lines.schema).parquet(folder.path)

    return StreamJob(warehouse, name, writer, read_output)


def count_lines_per_file(
    validated_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count accepted lines, rejected lines and accepted street-light lines per file."""
    is_accepted = F.col("verdict") == ACCEPTED
    return validated_lines.groupBy("file_name").agg(
        F.count_if(is_accepted).alias("accepted_lines"),
        F.count_if(F.col("verdict") == REJECTED).alias("rejected_lines"),
        F.count_if(is_accepted & rules.is_street_light()).alias("street_light_lines"),
    )


def track_feeder_load(
    warehouse: Warehouse,
    inventory: DataFrame,
    one_month: DataFrame,
    rules: Rules = DEFAULT_RULES,
    buckets: int | None = None,
) -> StreamJob:
    """Maintain each feeder's light count, missing-estimate count and kWh for one month from the inventory stream."""
    lights = filter_subtype(stage("street_lights", inventory), rules)
    totals = feeder_totals(lights, one_month, rules).drop("month_num")
    return upsert_aggregate(
        warehouse, "feeder_load", totals, FEEDER_KEYS, buckets=buckets
    )

"""Streaming entry points: each replays a table from a data directory into a scratch warehouse and reads the result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duskwatt.defaults import REPORT_MONTH
from duskwatt.operators.rates import PAIR_KEY_COLUMNS
from duskwatt.plans.model import LightingModel
from duskwatt.sources.tables import read_table
from duskwatt.sources.warehouse import Warehouse
from duskwatt.streaming import billing, inventory
from duskwatt.streaming.runner import replay


def stream_light_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export lines and return the number of accepted and quarantined lines per file."""
    job_factory = partial(inventory.ingest_lines, Warehouse.scratch(spark))
    return inventory.count_lines_per_file(
        replay(read_table(spark, data_dir, "light_export_lines"), job_factory)
    )


def stream_feeder_load(
    spark: SparkSession, data_dir: str, month: int = REPORT_MONTH
) -> DataFrame:
    """Stream the inventory and return a month's street-light totals per feeder."""
    one_month = LightingModel.from_folder(spark, data_dir).darkness(month)
    job_factory = partial(
        inventory.track_feeder_load, Warehouse.scratch(spark), one_month=one_month
    )
    return replay(read_table(spark, data_dir, "street_lights"), job_factory)


def stream_current_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rate history out of order and return each active light's current billing rate."""
    connections = LightingModel.from_folder(spark, data_dir).staged("connections")
    job_factory = partial(
        billing.track_current_rates, Warehouse.scratch(spark), connections=connections
    )
    rates = replay(read_table(spark, data_dir, "rate_history"), job_factory)
    return rates.select("equipment_key", "location_key", "connect_seq", "rate1")


def stream_connection_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log and return the latest state of each changed lighting connection."""
    job_factory = partial(billing.track_connection_state, Warehouse.scratch(spark))
    states = replay(read_table(spark, data_dir, "connection_changes"), job_factory)
    return states.select(
        *PAIR_KEY_COLUMNS, "change_id", "changed_at", "state", "fixed_mult"
    )


def stream_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of deduplicated lighting connection changes, and of those that missed a monthly run."""
    job_factory = partial(billing.track_daily_changes, Warehouse.scratch(spark))
    return replay(read_table(spark, data_dir, "connection_changes"), job_factory)


def stream_change_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each location's lighting changes into bursts, to detect bulk edits before a monthly run."""
    # Every replay delivery spans all days, so partitioning by day would only increase the file count.
    job_factory = partial(
        billing.track_change_bursts, Warehouse.scratch(spark), by_day=False
    )
    return replay(read_table(spark, data_dir, "connection_changes"), job_factory)

"""Queries over a data folder that each show values before and after one column transformation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duskwatt.defaults import REPORT_MONTH
from duskwatt.functions import dates, energy, text
from duskwatt.functions.columns import truncate_to_integer
from duskwatt.operators.estimates import expand_months, measured_kwh
from duskwatt.plans.model import LightingModel
from duskwatt.schemas import CLASS_WIDTH, IMPORTER_WIDTH
from duskwatt.sources.tables import read_lighting, read_table

_IDS = ["location_id", "equipment_id"]


def left_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connections by the two-character equipment id prefix that distinguishes lights from meters."""
    connections = read_table(spark, data_dir, "billing_connections")
    prefix = text.left_chars("equipment_id", 2)
    return connections.groupBy(prefix.alias("prefix")).agg(
        F.count("*").alias("connections")
    )


def trimmed_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lights by circuit code length. Codes of two characters or fewer have no feeder."""
    lights = read_table(spark, data_dir, "street_lights")
    return lights.groupBy(text.trimmed_length("circuit").alias("circuit_length")).agg(
        F.count("*").alias("lights")
    )


def account_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each street light's importer account, for tracing an importer row back to its light."""
    lights = LightingModel.from_folder(spark, data_dir).street_lights
    return lights.select(
        "object_id_1", "tag_number", "pole", text.account_number().alias("account")
    )


def bounded_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each billing equipment class alongside its truncated values for loading and for the importer."""
    return read_lighting(spark, data_dir, "billing_equipment").select(
        "*",
        text.bounded_string("equipment_class", CLASS_WIDTH).alias("loaded_class"),
        text.bounded_string("equipment_class", IMPORTER_WIDTH).alias("delivered_class"),
    )


def cast_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lighting connection's start timestamp from billing and the date it is loaded as."""
    connections = read_lighting(spark, data_dir, "billing_connections")
    return connections.select(
        *_IDS,
        "connection_date",
        dates.cast_date("connection_date").alias("connection_day")
    )


def iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each street light's installation date and the ISO string sent to the importer."""
    lights = LightingModel.from_folder(spark, data_dir).street_lights
    return lights.select(
        "object_id_1",
        "date_installed",
        dates.iso_date("date_installed").alias("connect_date"),
    )


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lighting connection's billed quantity and the integer light count derived from it."""
    connections = read_lighting(spark, data_dir, "billing_connections")
    return connections.select(
        *_IDS, "consumption", truncate_to_integer("consumption").alias("fixed_mult")
    )


def energy_kwh(
    spark: SparkSession, data_dir: str, month: int = REPORT_MONTH
) -> DataFrame:
    """Return each active rental connection's exact monthly kWh, before rounding."""
    model = LightingModel.from_folder(spark, data_dir)
    exact_kwh = energy.energy_kwh("wattage", F.col("ticks") * F.col("fixed_mult"))
    return expand_months(model.rentals, model.darkness(month)).select(
        *_IDS, "wattage", "fixed_mult", exact_kwh.alias("exact_kwh")
    )


def guarded_fallback(
    spark: SparkSession, data_dir: str, month: int = REPORT_MONTH
) -> DataFrame:
    """Return each street light's unrounded monthly kWh and its basis (measured or nameplate)."""
    model = LightingModel.from_folder(spark, data_dir)
    return expand_months(model.street_lights, model.darkness(month)).select(
        "object_id_1",
        "kwh_hr",
        "wattage",
        energy.guarded_fallback(F.lit("measured"), F.lit("nameplate")).alias("basis"),
        energy.guarded_fallback(
            measured_kwh(), energy.energy_kwh("wattage", "ticks")
        ).alias("exact_kwh"),
    )


def round_kwh(
    spark: SparkSession, data_dir: str, month: int = REPORT_MONTH
) -> DataFrame:
    """Return each street light's monthly kWh before and after rounding."""
    unrounded = guarded_fallback(spark, data_dir, month)
    return unrounded.select(
        "object_id_1", "exact_kwh", energy.round_kwh("exact_kwh").alias("est_kwh")
    )

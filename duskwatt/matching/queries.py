"""Entity resolution jobs that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duskwatt.defaults import REPORT_MONTH
from duskwatt.functions.columns import total
from duskwatt.matching.identity import Identities
from duskwatt.matching.streets import resolve_streets
from duskwatt.operators.estimates import estimate_street_lights, filter_subtype
from duskwatt.operators.inventory import LIGHT_ID
from duskwatt.operators.joins import union_all
from duskwatt.plans.model import LightingModel
from duskwatt.sources.export_lines import ACCEPTED, validate_lines
from duskwatt.sources.scratch import materialize
from duskwatt.sources.tables import read_table

_LOCATION_COLUMNS = ["latitude", "longitude", "circuit"]


def street_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every inventory row with its canonical street, resolving abbreviations and typos."""
    lights = read_table(spark, data_dir, "street_lights").select(
        LIGHT_ID, "street", *_LOCATION_COLUMNS
    )
    return resolve_streets(lights).drop(*_LOCATION_COLUMNS)


def street_energy(
    spark: SparkSession, data_dir: str, month: int = REPORT_MONTH
) -> DataFrame:
    """Aggregate light counts and a month's energy use by resolved street. Lights with no street name share one row."""
    model = LightingModel.from_folder(spark, data_dir)
    lights = model.staged("street_lights").select(
        "street", *_LOCATION_COLUMNS, "subtype_cd", "kwh_hr", "wattage"
    )
    return (
        estimate_street_lights(
            filter_subtype(resolve_streets(lights)), model.darkness(month)
        )
        .groupBy("street_id", "street_name")
        .agg(
            F.count("*").alias("lights"),
            F.count_if("respelt").alias("respelt_lights"),
            F.count_if(F.col("est_kwh").isNull()).alias("missing_kwh"),
            total("est_kwh").alias("total_kwh"),
        )
    )


def light_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct records of the prior, current and next exports with their stable `light_key`."""
    validated_lines = materialize(
        validate_lines(read_table(spark, data_dir, "light_export_lines"))
    )
    prior = Identities().carry_to(
        "prior", read_table(spark, data_dir, "street_lights_prior")
    )
    current = prior.carry_to("current", read_table(spark, data_dir, "street_lights"))
    upcoming = current.carry_to(
        "next", validated_lines.filter(F.col("verdict") == ACCEPTED)
    )
    output_columns = [
        "light_key",
        LIGHT_ID,
        "tag_key",
        "pole_key",
        "copies",
        "match",
        "changes",
    ]
    return union_all(
        identities.present().select(F.lit(name).alias("export_name"), *output_columns)
        for name, identities in {
            "prior": prior,
            "current": current,
            "next": upcoming,
        }.items()
    )

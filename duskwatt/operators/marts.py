"""The two fixed export layouts for the loss-analysis importers. Each covers one month, with all fields as strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskwatt.functions.columns import ColumnOrName, total
from duskwatt.functions.dates import iso_date, report_month
from duskwatt.functions.text import account_number, bounded_string, null_string
from duskwatt.schemas import IMPORTER_WIDTH

RENTAL, STREET = "rental", "street"
POPULATIONS = (RENTAL, STREET)

KWH_FIELDS = {RENTAL: "KWH", STREET: "kWh"}


def _importer_layout(population: str) -> dict[str, ColumnOrName]:
    """Map output field names to source expressions. The importer requires this exact spelling and order."""
    if population == RENTAL:
        return {
            "LocationID": "location_id",
            "ConnectionDate": iso_date("connection_date"),
            "DisConnectionDate": iso_date("disconnection_date"),
            "EquipmentID": "equipment_id",
            "Rate1": "rate1",
            "EquipClass": "equip_class",
            "Wattage": "wattage",
            "KWH": "est_kwh",
        }
    if population == STREET:
        return {
            "Account Number": account_number(),
            "Account Sub": null_string(),
            "Sequence": null_string(),
            "Connect Date": iso_date("date_installed"),
            "Disconnect Date": null_string(),
            "Substation": "substation",
            "Feeder": "feeder",
            "Rate Type": null_string(),
            "kWh": "est_kwh",
            "Wattage": "wattage",
        }
    raise ValueError(f"The population must be one of {POPULATIONS}, not {population!r}")


def field_names(population: str) -> list[str]:
    return list(_importer_layout(population))


def importer_fields(population: str) -> list[Column]:
    """Return column expressions that project a population's monthly estimates to its importer layout."""
    return [
        bounded_string(expr, IMPORTER_WIDTH).alias(name)
        for name, expr in _importer_layout(population).items()
    ]


def filter_report_month(monthly_df: DataFrame, month: int | str) -> DataFrame:
    """Filter rows to the given month, which must be between 1 and 12."""
    return monthly_df.filter(F.col("month_num") == report_month(month))


def mart_totals(population: str) -> list[Column]:
    """Return the `row_count`, `missing_kwh` and `total_kwh` aggregate expressions for importer rows."""
    kwh = F.col(KWH_FIELDS[population]).cast("long")
    return [
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(kwh.isNull()).alias("missing_kwh"),
        total(kwh).alias("total_kwh"),
    ]


def compute_corrections(delivered_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Diff delivered against expected rows, returning each row to `withdraw` or `add` with its count in `copies`."""
    signed_df = delivered_df.withColumn("sign", F.lit(-1)).unionByName(
        expected_df.withColumn("sign", F.lit(1))
    )
    diff_df = (
        signed_df.groupBy(delivered_df.columns)
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
    )
    action = F.when(F.col("surplus") > 0, "add").otherwise("withdraw")
    return diff_df.select(
        action.alias("action"), *delivered_df.columns, F.abs("surplus").alias("copies")
    )

"""CSV exports for the downstream importers, and the mart archive partitioned by month."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ShortType, StringType, StructType

from duskwatt.functions.dates import report_month
from duskwatt.operators.marts import RENTAL, field_names, importer_fields
from duskwatt.plans.model import LightingModel
from duskwatt.schemas import schema_of
from duskwatt.sources.csv_files import read_csv, write_csv
from duskwatt.sources.folders import Folder
from duskwatt.sources.partitioned import PartitionedTable
from duskwatt.sources.warehouse import ARCHIVE, Warehouse


def mart_schema(population: str) -> StructType:
    return schema_of(**dict.fromkeys(field_names(population), StringType()))


def export_importer_file(
    mart_df: DataFrame,
    out_dir: str,
    population: str,
    month: int,
    parts: int | None = None,
    **csv_options,
) -> str:
    """Export a mart as CSV, replacing any previous export for the population and month, and return its path.

    The rows have no month column, so the month is encoded in the path: `<out_dir>/<population>_<mm>.csv`. This is
    a directory of part files, each with a header. The file count depends on the data unless `parts` is set.
    The path appears only after all rows are written. Any previous export is moved to `_replaced`, since an
    importer may already have read it.
    """
    folder = Folder(mart_df.sparkSession, out_dir)
    name = f"{population}_{report_month(month):02d}.csv"
    temp_dir = folder.new_child("_pending")
    export_df = mart_df.select(field_names(population))
    try:
        write_csv(
            export_df.repartition(parts) if parts else export_df,
            folder / temp_dir,
            **csv_options,
        )
        if name in folder.names():
            folder.move(
                name,
                folder
                / f"_replaced/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}/{name}",
            )
        folder.move(temp_dir, folder / name)
    finally:
        folder.remove_own_child(temp_dir)
    return f"{out_dir}/{name}"


def read_importer_file(
    spark: SparkSession, path: str, population: str, **csv_options
) -> DataFrame:
    """Read an export using the importer's schema. The read fails if the header does not match."""
    return read_csv(spark, path, mart_schema(population), **csv_options)


class MartArchive:
    """Archive of a population's mart rows, partitioned by month so each month can be overwritten independently."""

    def __init__(self, warehouse: Warehouse, population: str):
        self.population = population
        schema = mart_schema(population).add("month_num", ShortType())
        self.table = PartitionedTable(
            warehouse.spark, warehouse.path(ARCHIVE, population), schema
        )

    def backfill(self, model: LightingModel) -> None:
        """Atomically overwrite the archive, running the billing joins once and writing one partition per month."""
        months = [row.month_num for row in model.darkness().collect()]
        df = self._rows(
            model.with_stored_rentals() if self.population == RENTAL else model, None
        )
        self.table.replace_all(
            {month: df.filter(F.col("month_num").eqNullSafe(month)) for month in months}
        )

    def restate(self, model: LightingModel, month: int) -> None:
        """Overwrite one month's partition, leaving the other partitions untouched."""
        self.table.replace_part(report_month(month), self._rows(model, month))

    def read(self) -> DataFrame:
        """Read all archived rows, including `month_num`."""
        return self.table.read()

    def read_month(self, month: int) -> DataFrame:
        """Read one month in the importer's schema."""
        return self.table.read([report_month(month)]).drop("month_num")

    def _rows(self, model: LightingModel, month: int | None) -> DataFrame:
        return model.monthly_kwh(self.population, month).select(
            *importer_fields(self.population), "month_num"
        )

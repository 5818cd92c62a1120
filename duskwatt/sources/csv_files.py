"""Read and write CSV files with headers, using a shared dialect.

Files are UTF-8. Nulls are empty fields, embedded quotes are doubled, backslashes are literal and
whitespace is preserved. Keyword arguments override any of Spark's CSV options.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duskwatt import schemas
from duskwatt.sources.tables import Sources

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_STRICT_OPTIONS = {
    "mode": "FAILFAST",
    "enforceSchema": False,
    "enableDateTimeParsingFallback": False,
}


def read_csv(
    spark: SparkSession, path: str, schema: StructType, **options
) -> DataFrame:
    """Read a CSV file or folder with an explicit schema. A header mismatch or malformed value fails the job.

    Multiline fields are supported, so each file is read by a single task. Split a large export into many
    files, or pass `multiLine=False` if it has no multiline fields.
    """
    return (
        spark.read.schema(schema)
        .options(**{**_DIALECT, **_STRICT_OPTIONS, "multiLine": True, **options})
        .csv(path)
    )


def write_csv(rows: DataFrame, path: str, **options) -> None:
    """Write CSV files to a new folder, with a header in each file."""
    rows.write.options(**{**_DIALECT, **options}).csv(path)


def csv_seeds(spark: SparkSession, seed_dir: str, **called: str) -> Sources:
    """Return a reader for the rate lookup, darkness profile and inventory seeds at `<seed_dir>/<name>.csv`.

    `called` maps canonical file and column names to their source names, where they differ.
    """

    def read_seed(name: str) -> DataFrame:
        seed_schema = schemas.SEEDS[name]
        csv_schema = schemas.schema_of(
            **{
                called.get(field.name, field.name): field.dataType
                for field in seed_schema
            }
        )
        return read_csv(
            spark, f"{seed_dir}/{called.get(name, name)}.csv", csv_schema
        ).toDF(*seed_schema.names)

    return read_seed

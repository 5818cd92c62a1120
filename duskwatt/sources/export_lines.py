"""Parse an inventory export line by line, so malformed lines can be rejected without failing the load."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from duskwatt.schemas import EXPORT_LINES, INVENTORY, INVENTORY_WIDTHS, schema_of
from duskwatt.sources.scratch import materialize

ACCEPTED, REJECTED = "accepted", "rejected"

ACCEPTED_ROWS = StructType([EXPORT_LINES["line_id"], *INVENTORY])
QUARANTINED_LINES = StructType([*EXPORT_LINES, StructField("reason", StringType())])

# Spark's casts accept whitespace, unit suffixes and partial dates. Exports must match these stricter formats.
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_CORRUPT_RECORD_COLUMN = "_miscounted"
_TEXT_FIELDS = schema_of(
    **dict.fromkeys([*INVENTORY.names, _CORRUPT_RECORD_COLUMN], StringType())
)
_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# The CSV parser fails on tens of thousands of fields. No valid line has more commas than this.
_MAX_COMMAS = len(INVENTORY) - 1 + sum(INVENTORY_WIDTHS.values())

# The parser also treats U+FFFF as end of line, so that character is escaped during parsing.
_ESCAPE_SQL = r"replace(replace({}, '\uFFFE', '\uFFFEa'), '\uFFFF', '\uFFFEb')"
_UNESCAPE_SQL = r"replace(replace({}, '\uFFFEb', '\uFFFF'), '\uFFFEa', '\uFFFE')"


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder, numbering lines both per file and globally in file name order.

    Large files are read in splits. Only per-split line counts go to a single partition, to compute offsets.
    """
    split_cols = ["file_path", "file_block_start"]
    meta_cols = [f"_metadata.{name}" for name in [*split_cols, "file_name"]]
    df = materialize(
        spark.read.text(path).select(
            *meta_cols, "value", F.monotonically_increasing_id().alias("at")
        )
    )
    file_window = Window.partitionBy(split_cols[0]).orderBy(split_cols[1])
    global_window = Window.orderBy(*split_cols)
    offsets_df = (
        df.groupBy(*split_cols)
        .agg(F.count("*").alias("lines"), F.max("at").alias("last_at"))
        .withColumns(
            {
                "last_no": F.sum("lines").over(file_window),
                "last_id": F.sum("lines").over(global_window),
            }
        )
    )
    return df.join(offsets_df, split_cols).selectExpr(
        "last_id - (last_at - at) AS line_id",
        "file_name",
        "int(last_no - (last_at - at)) AS line_no",
        "value AS line_text",
    )


def _cast_field_sql(field: StructField) -> str:
    """Build SQL that casts a field to its declared type, yielding null for empty or invalid values."""
    text = f"fields.{field.name}"
    if isinstance(field.dataType, StringType):
        text = _UNESCAPE_SQL.format(text)
        return f"if(length({text}) <= {INVENTORY_WIDTHS[field.name]}, {text}, NULL) AS {field.name}"
    pattern = {DoubleType(): _DECIMAL_PATTERN, DateType(): _ISO_DATE_PATTERN}.get(
        field.dataType, _INTEGER_PATTERN
    )
    return f"if({text} RLIKE r'{pattern}', try_cast({text} AS {field.dataType.simpleString()}), NULL) AS {field.name}"


def _rejection_reason_sql(field: StructField) -> str:
    """Build a SQL `WHEN` clause with the rejection reason for a non-empty field that fails validation."""
    condition = f"fields.{field.name} IS NOT NULL AND {field.name} IS NULL"
    if isinstance(field.dataType, StringType):
        return f"WHEN {condition} THEN '{field.name} is longer than {INVENTORY_WIDTHS[field.name]} characters'"
    if isinstance(field.dataType, DoubleType):
        condition += f" OR abs({field.name}) = double('inf')"
    return f"WHEN {condition} THEN '{field.name} is not a valid {field.dataType.simpleString()}'"


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate each line, skipping file headers. `lines_df` may be a streaming DataFrame.

    The `verdict` is `accepted`, with the 20 typed inventory columns, or `rejected`, with the `line_text` and
    the first failure `reason`. Empty fields become null, whitespace is preserved, and "NULL" is a literal string.
    """
    reason_sql = (
        "CASE WHEN line_text = '' THEN 'the line is empty' "
        f"WHEN fields.{_CORRUPT_RECORD_COLUMN} IS NOT NULL THEN 'the line does not have {len(INVENTORY)} fields' "
        f"{' '.join(map(_rejection_reason_sql, INVENTORY))} END"
    )
    comma_count = F.octet_length("line_text") - F.octet_length(
        F.replace("line_text", F.lit(","))
    )
    sanitized_line = F.when(comma_count > _MAX_COMMAS, ",").otherwise(
        F.expr(_ESCAPE_SQL.format("line_text"))
    )
    return (
        lines_df.filter(F.col("line_no") != 1)
        .withColumn(
            "fields",
            F.from_csv(sanitized_line, _TEXT_FIELDS.simpleString(), _CSV_OPTIONS),
        )
        .selectExpr("*", *map(_cast_field_sql, INVENTORY))
        .withColumn("reason", F.expr(reason_sql))
        .selectExpr(
            "line_id",
            "file_name",
            "line_no",
            *INVENTORY.names,
            "if(reason IS NULL, NULL, line_text) AS line_text",
            "reason",
            f"if(reason IS NULL, '{ACCEPTED}', '{REJECTED}') AS verdict",
        )
    )

"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskwatt.functions.columns import ColumnOrName, as_column

# Word separators, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a bigint and `text` with nulls replaced by empty strings."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        null_to_empty("text").alias("text"),
    )


def content_key(content: ColumnOrName) -> Column:
    """Return the first 16 bytes of the content's SHA-256, for use as a grouping or join key."""
    return F.substring(F.unhex(F.sha2(content, 256)), 1, 16)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` without re-evaluating `value` for each array element that a lambda in `func` processes."""
    return F.transform(F.array(value), lambda x: func(x))[0]

"""String truncation, matching and concatenation."""

from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from duskwatt.functions.columns import ColumnOrName, as_column

_PUSHDOWN_PREFIX_CHARS = 3


def match_key(text: ColumnOrName, ignore_case: bool = True) -> Column:
    """Normalise a string for comparison. The billing system ignores trailing spaces and, usually, case."""
    trimmed = F.rtrim(text)
    return F.lower(trimmed) if ignore_case else trimmed


def nonblank_key(text: ColumnOrName) -> Column:
    """Return the `match_key` of a string, or null if it is blank."""
    return F.nullif(match_key(text), F.lit(""))


def starts_with(text: ColumnOrName, prefix: str, ignore_case: bool = True) -> Column:
    """Check whether a string starts with `prefix`.

    Case variants of the leading characters are enumerated to allow predicate pushdown: Parquet and JDBC
    sources can evaluate a plain prefix filter, but not one on a lower-cased column.
    """
    text = as_column(text)
    if not ignore_case:
        return text.startswith(prefix)
    char_variants = [
        sorted({char.lower(), char.upper()}) for char in prefix[:_PUSHDOWN_PREFIX_CHARS]
    ]
    matches = reduce(
        or_, (text.startswith("".join(variant)) for variant in product(*char_variants))
    )
    if len(prefix) > _PUSHDOWN_PREFIX_CHARS:
        matches &= F.lower(left_chars(text, len(prefix))) == prefix.lower()
    return matches


def left_chars(text: ColumnOrName, count: int) -> Column:
    """Return the first `count` characters (code points) of a string."""
    return F.substring(text, 1, count)


def trimmed_length(text: ColumnOrName) -> Column:
    """Return the length of a string, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def bounded_string(value: ColumnOrName, width: int) -> Column:
    """Cast a value to string and truncate it to `width`. Spark's `varchar(n)` would fail on longer values."""
    return left_chars(as_column(value).cast("string"), width)


def null_string() -> Column:
    """Return a null literal cast to string, since file formats require a concrete type."""
    return F.lit(None).cast("string")


def account_number(
    tag: ColumnOrName = "tag_number", light_id: ColumnOrName = "object_id_1"
) -> Column:
    """Build the `<tag>-<id>` account used in place of a street light's meter. Null parts are left empty."""
    return F.concat_ws("", tag, F.lit("-"), as_column(light_id).cast("string"))


def valid_circuit_key(circuit: ColumnOrName = "circuit") -> Column:
    """Return a circuit code's match key if it includes both a substation and a feeder, otherwise null."""
    key = match_key(circuit)
    return F.when(F.length(key) > 2, key)

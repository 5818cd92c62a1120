"""Process the billing change log into an SCD Type 2 history and a replica of the connections table."""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from duskwatt.functions.dates import cast_date
from duskwatt.operators.joins import splittable_join
from duskwatt.operators.ordering import max_row_per_key, with_lead
from duskwatt.operators.rates import PAIR_KEY_COLUMNS, with_pair_keys
from duskwatt.rules import DEFAULT_RULES, Rules
from duskwatt.schemas import BILLING_CONNECTIONS, CONNECTION_CHANGES, schema_of
from duskwatt.session import run_concurrently
from duskwatt.sources.partitioned import (
    KeyedTable,
    PartitionedTable,
    estimate_bucket_count,
)
from duskwatt.sources.warehouse import LIVE, QUARANTINE, Warehouse

# Changes are applied in event-time order, regardless of when they arrived in the log.
CHANGE_ORDER = ["changed_at", "change_id"]

_PAIR_FIELDS = schema_of(**dict.fromkeys(PAIR_KEY_COLUMNS, StringType()))


def has_both_ids() -> Column:
    return F.col("location_id").isNotNull() & F.col("equipment_id").isNotNull()


def is_delete() -> Column:
    return F.col("change_type") == "delete"


def build_version_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with each version valid from `valid_from` until the next change of any type.

    Of a connection's changes with the same timestamp, only the last is kept, which also removes duplicates.
    """
    keyed_changes = with_pair_keys(changes.filter(has_both_ids())).withColumnRenamed(
        "changed_at", "valid_from"
    )
    state_columns = ["connection_status", "consumption"]
    deduplicated = max_row_per_key(
        keyed_changes,
        [*PAIR_KEY_COLUMNS, "valid_from"],
        ["change_id"],
        ["change_type", *state_columns],
    )
    epoch_hour = F.unix_date(cast_date("valid_from")) * 24 + F.hour("valid_from")
    versions = with_lead(
        deduplicated,
        PAIR_KEY_COLUMNS,
        order="valid_from",
        band=epoch_hour,
        value="valid_from",
        name="valid_to",
    )
    return versions.filter(~is_delete()).select(
        "change_id", *PAIR_KEY_COLUMNS, "valid_from", "valid_to", *state_columns
    )


def monthly_batches(changes: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield a (yyyymm, batch) tuple for each calendar month of `posted_at`, oldest first."""
    months = (
        changes.select(F.year("posted_at"), F.month("posted_at")).distinct().collect()
    )
    for year, month in sorted(months):
        start = f"TIMESTAMP_NTZ '{year:04d}-{month:02d}-01'"
        yield year * 100 + month, changes.filter(
            f"posted_at >= {start} AND posted_at < {start} + INTERVAL 1 MONTH"
        )


def get_latest_changes(changes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the latest change for each (location, equipment) pair, ignoring changes where either id is null."""
    candidates = with_pair_keys(changes.filter(has_both_ids()), rules)
    value_columns = [
        name for name in CONNECTION_CHANGES.names if name not in CHANGE_ORDER
    ]
    return max_row_per_key(
        candidates, PAIR_KEY_COLUMNS, CHANGE_ORDER, value_columns
    ).select(CONNECTION_CHANGES.names)


def apply_latest_changes(
    billing_connections: DataFrame,
    latest_changes: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Apply the upserts and deletes from `get_latest_changes`. Each change replaces or deletes all rows of its pair."""
    changed_keys = with_pair_keys(latest_changes, rules).select(PAIR_KEY_COLUMNS)
    unchanged = splittable_join(
        with_pair_keys(billing_connections, rules),
        changed_keys,
        PAIR_KEY_COLUMNS,
        "anti",
    ).drop(*PAIR_KEY_COLUMNS)
    return unchanged.union(
        latest_changes.filter(~is_delete()).select(unchanged.columns)
    )


def filter_newer_changes(
    latest_changes: DataFrame, applied_changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep changes that are newer than the last change applied to their key, or whose key has no applied change."""
    applied_versions = applied_changes.select(
        *keys, F.struct(*CHANGE_ORDER).alias("_held")
    )
    is_newer = F.col("_held").isNull() | (F.struct(*CHANGE_ORDER) > F.col("_held"))
    return (
        latest_changes.join(applied_versions, list(keys), "left")
        .filter(is_newer)
        .drop("_held")
    )


def get_quarantine_table(warehouse: Warehouse, name: str) -> PartitionedTable:
    """Return the quarantine table for changes with a missing id, partitioned by batch number."""
    return PartitionedTable(
        warehouse.spark, warehouse.path(QUARANTINE, name), CONNECTION_CHANGES
    )


class ConnectionReplica:
    """A replica of `billing_connections` maintained from the change log, stored as `live.connections`.

    A companion table tracks when each updated or deleted pair was last changed, so a late-arriving older change cannot
    overwrite newer data or restore a deleted row. Batches are therefore idempotent and can be applied in any order.
    Each batch reads and rewrites only the buckets of the pairs it changes.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = "connections",
        rules: Rules = DEFAULT_RULES,
    ):
        self.spark, self.rules = warehouse.spark, rules
        table_schema = StructType([*BILLING_CONNECTIONS, *_PAIR_FIELDS])
        edits_schema = StructType(
            [*_PAIR_FIELDS, *(CONNECTION_CHANGES[column] for column in CHANGE_ORDER)]
        )
        self._table = KeyedTable(
            self.spark, warehouse.path(LIVE, name), table_schema, PAIR_KEY_COLUMNS
        )
        self._table.list_with(
            partial(warehouse.list_parts, LIVE, name), len(BILLING_CONNECTIONS)
        )
        self._last_edits = KeyedTable(
            self.spark,
            warehouse.path(LIVE, f"{name}_last_edits"),
            edits_schema,
            PAIR_KEY_COLUMNS,
        )
        self.set_aside = get_quarantine_table(warehouse, name)

    def start(self, billing_connections: DataFrame, buckets: int | None = None) -> None:
        """Initialize or reset the replica from a full snapshot.

        The bucket count defaults to an estimate from the snapshot size. Any change takes precedence over the snapshot.
        """
        buckets = buckets or estimate_bucket_count(billing_connections)
        self._last_edits.overwrite(self._last_edits.read([]), buckets)
        self._table.overwrite(with_pair_keys(billing_connections, self.rules), buckets)

    def apply(self, batch_number: int, changes: DataFrame) -> None:
        """Merge a batch and quarantine changes with a missing id in `set_aside`. If interrupted, retry the batch."""
        run_concurrently(
            self.spark,
            lambda: self._merge(
                with_pair_keys(get_latest_changes(changes, self.rules), self.rules)
            ),
            lambda: self.set_aside.replace_part(
                batch_number, changes.filter(~has_both_ids())
            ),
        )

    def read(self) -> DataFrame:
        """Return the stored connections."""
        return self._table.read().drop(*PAIR_KEY_COLUMNS)

    def _merge(self, latest_changes: DataFrame) -> None:
        if not self._table.folder.current():
            raise ValueError("The connections must be started from a full copy first")
        last_edits = self._last_edits
        with (
            last_edits.staged(latest_changes) as batch,
            last_edits.staged(
                filter_newer_changes(
                    batch.rows, last_edits.matching(batch), PAIR_KEY_COLUMNS
                )
            ) as newer_changes,
        ):
            self._table.replace(newer_changes, newer_changes.rows.filter(~is_delete()))
            last_edits.replace(newer_changes, newer_changes.rows)

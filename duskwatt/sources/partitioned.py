"""Tables that support partition-level overwrites, such as by archive month, streaming batch or key bucket."""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duskwatt.functions.columns import ColumnOrName, as_column
from duskwatt.operators.joins import splittable_join
from duskwatt.session import run_concurrently
from duskwatt.sources.tables import estimated_bytes, create_local_dataframe
from duskwatt.sources.versions import Version, VersionedFolder

_PART = "part"

# Table property holding the number of leading columns exposed in the catalog.
LISTED = "listed_columns"

BUCKET_BYTES = 32 * 2**20

# Update keys are broadcast if their measured size does not exceed this threshold.
MAX_BROADCAST_KEY_BYTES = 32 * 2**20
_BYTES_PER_FIELD = 16


class PartitionedTable:
    """A Parquet table with numbered partitions. Each write is atomic across all partitions it replaces."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self.folder = VersionedFolder(spark, path)
        self._properties: dict[str, int] = {}
        self._announce: Callable[[Version], None] = lambda version: None

    def list_with(self, on_commit: Callable[[Version], None], columns: int) -> None:
        """Set the callback that registers each new version in the catalog, and how many leading columns to expose."""
        self._properties[LISTED], self._announce = columns, on_commit

    def parts(self) -> list[int]:
        return sorted(map(int, self._current().parts))

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. File listing is skipped for pruned partitions."""
        locations = self._current().parts
        paths = [
            self.folder / location
            for part, location in locations.items()
            if parts is None or int(part) in parts
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace_part(self, part: int, rows: DataFrame) -> None:
        """Overwrite one partition with `rows`. This operation is idempotent."""
        data_dir = self.folder.new_data_folder()
        self._write(rows, data_dir)
        self._commit({str(part): data_dir}, [part])

    def replace_all(self, parts: Mapping[int, DataFrame]) -> None:
        """Overwrite the table with a few partitions, writing each separately to avoid sorting by partition."""
        data_dir = self.folder.new_data_folder()
        locations = {str(part): f"{data_dir}/{_PART}={part}" for part in parts}
        run_concurrently(
            self.spark,
            *(
                partial(self._write, df, locations[str(part)])
                for part, df in parts.items()
            ),
        )
        self._commit(locations, None)

    def replace_parts(
        self, rows: DataFrame, part: ColumnOrName, parts: Collection[int] | None = None
    ) -> None:
        """Overwrite the given partitions, or the whole table, with `rows` partitioned by `part`."""
        data_dir = self.folder.new_data_folder()
        partitioned_df = rows.select(*self.schema.names, as_column(part).alias(_PART))
        partitioned_df.write.partitionBy(_PART).parquet(self.folder / data_dir)
        subfolders = [
            name for name in self.folder.names(data_dir) if name.startswith(f"{_PART}=")
        ]
        self._commit(
            {
                name.removeprefix(f"{_PART}="): f"{data_dir}/{name}"
                for name in subfolders
            },
            parts,
        )

    def _write(self, rows: DataFrame, place: str) -> None:
        rows.select(self.schema.names).write.parquet(self.folder / place)

    def _current(self) -> Version:
        return self.folder.current() or Version(self.schema, {})

    def _commit(
        self, written_parts: dict[str, str], replaced_parts: Collection[int] | None
    ) -> None:
        current_parts = {} if replaced_parts is None else self._current().parts
        retained_parts = {
            part: location
            for part, location in current_parts.items()
            if int(part) not in replaced_parts
        }
        version = Version(
            self.schema, retained_parts | written_parts, dict(self._properties)
        )
        self.folder.commit(version)
        self._announce(version)


def estimate_bucket_count(rows: DataFrame) -> int:
    """Estimate the bucket count at `BUCKET_BYTES` per bucket, or use default parallelism if the size is unknown."""
    size = estimated_bytes(rows)
    return (
        rows.sparkSession.sparkContext.defaultParallelism
        if size is None
        else size // BUCKET_BYTES + 1
    )


@dataclass(frozen=True)
class StagedUpdates:
    """Materialized updates, the partitions they affect and whether their keys are small enough to broadcast."""

    rows: DataFrame
    parts: frozenset[int]
    few_keys: bool

    def filter(
        self, df: DataFrame, keys: Sequence[str], how: str = "semi"
    ) -> DataFrame:
        """Return the rows of `df` that match an update on `keys`, or the unmatched rows if `how` is "anti"."""
        keys_df = self.rows.select(*keys)
        keys_df = F.broadcast(keys_df) if self.few_keys else keys_df.distinct()
        return splittable_join(df, keys_df, keys, how, nulls_match=True)


class KeyedTable(PartitionedTable):
    """A table that supports upserts by key, reading and rewriting only the affected buckets.

    Args:
        keys: The merge key columns. Keys need not be unique, and matching is null-safe.
        buckets: The bucket count, fixed by the first write. If omitted, it grows with the table.
        bucket_by: The columns to hash for bucketing, by default the full key. Must be determined by the key.
        part: A non-null numeric expression derived from the key, such as its day, to use instead of hash buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        buckets: int | None = None,
        bucket_by: Sequence[str] = (),
        part: Column | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self._bucket_by = bucket_by or keys
        self._part = part
        initial_properties = {
            "buckets": buckets or 1,
            "grows": int(not buckets and part is None),
        }
        self._properties = self._current().properties or initial_properties

    @property
    def _bucket(self) -> Column:
        hash_bucket = F.pmod(
            F.xxhash64(*self._bucket_by), F.lit(self._properties["buckets"])
        )
        return hash_bucket if self._part is None else self._part

    def overwrite(self, rows: DataFrame, buckets: int | None = None) -> None:
        """Overwrite all rows, optionally changing the bucket count."""
        self._properties["buckets"] = buckets or self._properties["buckets"]
        try:
            self.replace_parts(self._by_bucket(rows), _PART)
        except BaseException:
            self._properties |= self._current().properties
            raise

    def upsert(self, rows: DataFrame) -> None:
        """Insert `rows`, replacing any existing rows with matching keys."""
        self.merge(rows, lambda existing_df, updates_df: updates_df)

    def merge(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Replace the existing rows that match `rows` by key with `merge_fn(matched_rows, rows)`."""
        if self.parts():
            with self.staged(rows) as updates:
                self.replace(updates, merge_fn(self.matching(updates), updates.rows))
            self._grow(updates.parts)
        else:
            self.overwrite(merge_fn(self.read(), rows))
            self._grow(self.parts())

    @contextmanager
    def staged(self, rows: DataFrame) -> Iterator[StagedUpdates]:
        """Materialize `rows` in a temporary staging folder, for use by any table with the same partitioning."""
        staging_dir = self.folder.new_child("updates")
        obs = Observation()
        key_bytes = sum(
            F.zeroifnull(F.octet_length(F.col(key).cast("string"))) + _BYTES_PER_FIELD
            for key in self.keys
        )
        metrics = F.collect_set(self._bucket).alias("parts"), F.sum(key_bytes).alias(
            "key_bytes"
        )
        try:
            rows.observe(obs, *metrics).write.parquet(self.folder / staging_dir)
            staged_df = self.spark.read.schema(rows.schema).parquet(
                self.folder / staging_dir
            )
            yield StagedUpdates(
                staged_df,
                frozenset(obs.get["parts"]),
                (obs.get["key_bytes"] or 0) <= MAX_BROADCAST_KEY_BYTES,
            )
        finally:
            self.folder.remove_own_child(staging_dir)

    def matching(self, updates: StagedUpdates, keys: Sequence[str] = ()) -> DataFrame:
        """Return existing rows that match an update on the table key, or on `keys`, which must determine the bucket."""
        return updates.filter(self.read(updates.parts), keys or self.keys)

    def replace(self, updates: StagedUpdates, rows: DataFrame) -> None:
        """Replace rows matching the update keys with `rows`. Other rows are not shuffled if the keys are broadcast."""
        if updates.parts:
            retained = updates.filter(self.read(updates.parts), self.keys, "anti")
            retained = (
                retained.withColumn(_PART, self._bucket)
                if updates.few_keys
                else self._by_bucket(retained)
            )
            self.replace_parts(
                retained.unionByName(self._by_bucket(rows)), _PART, updates.parts
            )

    def _grow(self, written_parts: Collection[int]) -> None:
        """Rebucket the table once its buckets have doubled in size, keeping the amortized write overhead constant."""
        if (
            self._properties.get("grows")
            and written_parts
            and estimate_bucket_count(self.read(written_parts)) > 2 * len(written_parts)
        ):
            table_df = self.read()
            if (
                required_buckets := estimate_bucket_count(table_df)
            ) >= 2 * self._properties["buckets"]:
                self.overwrite(table_df, required_buckets)

    def _by_bucket(self, rows: DataFrame) -> DataFrame:
        """Assign buckets and rebalance, which limits files per bucket while splitting skewed buckets across tasks."""
        return rows.select(*self.schema.names, self._bucket.alias(_PART)).hint(
            "rebalance", _PART
        )

"""Utilities for starting, resuming and backfilling streaming jobs."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from duskwatt.sources.folders import Folder
from duskwatt.sources.partitioned import KeyedTable, estimate_bucket_count
from duskwatt.sources.scratch import scratch_path
from duskwatt.sources.warehouse import LIVE, Warehouse

Transform = Callable[[DataFrame], DataFrame]

# Late rows must not be dropped, so state is never evicted. RocksDB keeps it on disk, not on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """A stream writer paired with a reader for its stored output.

    The checkpoint is stored in the warehouse, so the job always resumes where it stopped. Every sink is
    idempotent, so reprocessing a batch neither loses nor duplicates rows.
    """

    warehouse: Warehouse
    name: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the streaming query with any Spark trigger, such as `processingTime="5 minutes"`."""
        checkpoint = self.warehouse.path(LIVE, f"{self.name}_checkpoint")
        with _temporary_conf_defaults(self.warehouse.spark, _STATE_SETTINGS):
            return (
                self.writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()


def _live_table(
    warehouse: Warehouse, name: str, schema: StructType, keys: Sequence[str], **layout
) -> KeyedTable:
    return KeyedTable(
        warehouse.spark, warehouse.path(LIVE, name), schema.toNullable(), keys, **layout
    )


def upsert_aggregate(
    warehouse: Warehouse, name: str, aggregate: DataFrame, keys: Sequence[str], **layout
) -> StreamJob:
    """Keep a table in sync with a streaming aggregate by upserting the groups updated in each micro-batch.

    `layout` passes `buckets` or `part` to the underlying `KeyedTable`.
    """
    table = _live_table(warehouse, name, aggregate.schema, keys, **layout)
    writer = aggregate.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: table.upsert(batch)
    )
    return StreamJob(warehouse, name, writer, table.read)


def upsert_best_per_key(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    keys: Sequence[str],
    deduplicate: Transform,
    prefilter: Transform = lambda df: df,
    buckets: int | None = None,
) -> StreamJob:
    """Maintain a table with one row per key, chosen by `deduplicate` from all rows that have passed `prefilter`.

    A row can only replace a lower-ranked one, so the table is the only state, and neither arrival order nor
    duplicates affect the result.
    """
    table = _live_table(
        warehouse, name, deduplicate(stream).schema, keys, buckets=buckets
    )

    def merge_batch(batch: DataFrame, _: int) -> None:
        table.merge(
            deduplicate(prefilter(batch)),
            lambda existing, updates: deduplicate(existing.unionByName(updates)),
        )

    return StreamJob(
        warehouse, name, stream.writeStream.foreachBatch(merge_batch), table.read
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Read Parquet files under `path` recursively as a stream with an explicit schema."""
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def replay(
    df: DataFrame,
    job_factory: Callable[[DataFrame], StreamJob],
    num_deliveries: int = 3,
) -> DataFrame:
    """Replay a static table through a streaming job in several deliveries and return the job's output.

    Rows are distributed round-robin, so they arrive far out of order. The job stops after each delivery and
    resumes from its checkpoint for the next, as it would when run periodically by a scheduler.

    Each batch opens and commits a state store per shuffle partition, however few rows it has. The partition
    count is therefore derived from the table size, unless the session already sets it.
    """
    spark = df.sparkSession
    folder = Folder(spark, scratch_path(spark, "replay"))
    deliveries = df.withColumn(
        "delivery", F.monotonically_increasing_id() % num_deliveries
    )
    deliveries.write.partitionBy("delivery").parquet(folder / "waiting")
    folder.make("arrived")
    job = job_factory(read_parquet_stream(spark, folder / "arrived", df.schema))
    num_partitions = max(
        estimate_bucket_count(df), spark.sparkContext.defaultParallelism
    )
    with _temporary_conf_defaults(
        spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        for name in folder.names("waiting"):
            if name.startswith("delivery="):
                folder.move(
                    f"waiting/{name}",
                    folder / f"arrived/{name.removeprefix('delivery=')}",
                )
                job.catch_up()
    return job.read()

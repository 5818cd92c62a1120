"""Commands that update tables incrementally between monthly runs."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from duskwatt.changes.connections import ConnectionReplica, monthly_batches
from duskwatt.changes.exports import (
    INVENTORY_TABLE,
    ingest_export,
    initialize_inventory,
    upsert_inventory,
)
from duskwatt.changes.live_mart import LiveRentalMart
from duskwatt.cli.options import (
    BUCKETS,
    INPUTS,
    MONTH,
    RESULT,
    WAREHOUSE,
    AddCommand,
    Invocation,
)
from duskwatt.functions.dates import report_month
from duskwatt.matching.identity import track_identities
from duskwatt.schemas import CONNECTION_CHANGES, TABLES
from duskwatt.sources.export_lines import read_export_files
from duskwatt.sources.warehouse import LIVE
from duskwatt.streaming import billing, inventory
from duskwatt.streaming.runner import StreamJob, read_parquet_stream


def _build_current_rates_job(run: Invocation, rows: DataFrame) -> StreamJob:
    connections_df = run.model.staged("connections")
    return billing.track_current_rates(
        run.warehouse, rows, connections_df, run.rules, run.options.buckets
    )


def _build_feeder_load_job(run: Invocation, rows: DataFrame) -> StreamJob:
    darkness_df = run.model.darkness(report_month(run.options.month))
    return inventory.track_feeder_load(
        run.warehouse, rows, darkness_df, run.rules, run.options.buckets
    )


def _make_change_stream_spec(
    job_factory: Callable[..., StreamJob],
) -> tuple[str, Callable]:
    def build_job(run: Invocation, rows: DataFrame) -> StreamJob:
        return job_factory(
            run.warehouse, rows, rules=run.rules, buckets=run.options.buckets
        )

    return "connection_changes", build_job


def _build_change_bursts_job(run: Invocation, rows: DataFrame) -> StreamJob:
    return billing.track_change_bursts(run.warehouse, rows, rules=run.rules)


# Maps each stream name to its source table and job factory.
_STREAMS = {
    "light_export": (
        "light_export_lines",
        lambda run, rows: inventory.ingest_lines(run.warehouse, rows),
    ),
    "feeder_load": ("street_lights", _build_feeder_load_job),
    "current_rates": ("rate_history", _build_current_rates_job),
    "connection_state": _make_change_stream_spec(billing.track_connection_state),
    "daily_changes": _make_change_stream_spec(billing.track_daily_changes),
    "change_bursts": ("connection_changes", _build_change_bursts_job),
}


def _ingest(run: Invocation) -> None:
    """Load an inventory export and quarantine invalid lines. With --merge, upsert it into the stored inventory."""
    accepted_table = ingest_export(
        run.warehouse, read_export_files(run.spark, run.options.files)
    )
    if run.options.merge:
        if not run.warehouse.table(LIVE, INVENTORY_TABLE).exists:
            initialize_inventory(run.warehouse, run.model.staged("street_lights"))
        upsert_inventory(run.warehouse, accepted_table.read())
    if run.options.identify:
        keyed_df = track_identities(
            run.warehouse, run.options.identify, accepted_table.read()
        )
        run.warehouse.table(LIVE, "keyed_export").recreate(keyed_df)


def _follow(run: Invocation) -> None:
    """Apply the billing change log to the connections replica or to a month's live rental mart."""
    if run.options.table == "connections":
        target = ConnectionReplica(run.warehouse, rules=run.rules)
        if run.options.start:
            target.start(run.source("billing_connections"), run.options.buckets)
    else:
        target = LiveRentalMart(run.warehouse, run.source, run.options.month, run.rules)
        if run.options.start:
            target.start(run.options.buckets)
    for batch_id, batch_df in monthly_batches(
        run.spark.read.schema(CONNECTION_CHANGES).parquet(run.options.log)
    ):
        target.apply(batch_id, batch_df)


def _stream(run: Invocation) -> None:
    """Process files added to a folder since the last run. With --every, keep running at that trigger interval."""
    source_table, build_job = _STREAMS[run.options.name]
    job = build_job(
        run, read_parquet_stream(run.spark, run.options.inbox, TABLES[source_table])
    )
    if run.options.every:
        job.start(processingTime=run.options.every).awaitTermination()
    else:
        job.catch_up()
        run.deliver(job.read())


def register(add_command: AddCommand) -> None:
    command = add_command("ingest", _ingest, WAREHOUSE)
    command.add_argument("files", help="a headed CSV file, or a folder of them")
    command.add_argument(
        "--merge", action="store_true", help="insert and update by light id"
    )
    command.add_argument(
        "--identify",
        metavar="EXPORT_NAME",
        help="give each light its lasting key: live.keyed_export",
    )

    command = add_command("follow", _follow, WAREHOUSE, INPUTS, MONTH, BUCKETS)
    command.add_argument("table", choices=("connections", "rental_mart"))
    command.add_argument(
        "--log",
        required=True,
        help="Parquet file or folder with each month's changes so far",
    )
    command.add_argument(
        "--start",
        action="store_true",
        help="first begin afresh from the billing tables",
    )

    command = add_command("stream", _stream, WAREHOUSE, MONTH, BUCKETS, RESULT)
    command.add_argument("name", choices=_STREAMS)
    command.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    command.add_argument("--every", metavar="INTERVAL", help="such as '5 minutes'")

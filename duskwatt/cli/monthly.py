"""Commands for the monthly pipeline, its individual steps and its exports."""

import logging

from duskwatt.cli.options import (
    EXTRAS,
    INPUTS,
    MONTH,
    POPULATION,
    RULES,
    WAREHOUSE,
    AddCommand,
    Invocation,
    read_database_config,
)
from duskwatt.functions.dates import report_month
from duskwatt.plans.delivery import MartArchive, export_importer_file
from duskwatt.plans.refresh import (
    Outcome,
    build,
    held_month,
    mart_name,
    mart_table,
    publish_mart,
    refresh,
    verify,
)
from duskwatt.plans.sync import load_seeds, sync_billing, sync_to_database
from duskwatt.schemas import IMPORTER_WIDTH
from duskwatt.sources.csv_files import write_csv
from duskwatt.sources.jdbc import SourceTable
from duskwatt.spatial.almanac import build_darkness_profile

log = logging.getLogger(__name__)

_TARGET_HELP = "JSON file that describes the target database"


def _refresh(run: Invocation) -> None:
    """Run the full monthly pipeline: sync, seed, check and publish."""
    options = run.options
    refresh(
        run.warehouse,
        run.source,
        options.month,
        populations=options.only,
        rules=run.rules,
        extracts=run.extracts,
    )


def _sync(run: Invocation) -> None:
    """Replicate the three billing tables into the raw layer."""
    Outcome(
        loads=sync_billing(run.warehouse, run.source, run.extracts, run.rules)
    ).or_raise()


def _replicate(run: Invocation) -> None:
    """Replicate the three billing tables into another database, under the same load rules as `sync`."""
    target_db, tables = read_database_config(run.options.to_db)
    table_names = {name: table.name for name, table in tables.items()}
    Outcome(
        loads=sync_to_database(
            run.source, target_db, table_names, run.extracts, run.rules
        )
    ).or_raise()


def _seed(run: Invocation) -> None:
    """Reload the rate lookup, the darkness profile and the inventory."""
    load_seeds(run.warehouse, run.source)


def _almanac(run: Invocation) -> None:
    """Compute the darkness profile for a latitude and write it as a new seed file."""
    write_csv(
        build_darkness_profile(run.spark, run.options.latitude),
        f"{run.options.seeds}/darkness_daily.csv",
    )


def _build(run: Invocation) -> None:
    """Validate and publish the marts from the existing raw layer."""
    month = report_month(run.options.month)
    if run.options.skip_checks:
        for population in run.options.only:
            publish_mart(run.warehouse, run.model, population, month)
    else:
        build(run.warehouse, run.model, month, run.options.only)


def _check(run: Invocation) -> None:
    """Run the data quality checks without publishing."""
    verify(run.model, run.options.month, run.options.only)


def _export(run: Invocation) -> None:
    """Export the published marts to the importers' CSV files or database."""
    options = run.options
    for population in options.only:
        mart = mart_table(run.warehouse, population)
        if not mart.exists:
            raise SystemExit(f"The {population} mart has not been published yet")
        if options.to_db:
            target_db, tables = read_database_config(options.to_db)
            destination = _resolve_table_name(tables, mart_name(population))
            target_db.replace_rows(
                mart.read(),
                destination,
                dict.fromkeys(mart.schema.names, IMPORTER_WIDTH),
            )
        else:
            destination = export_importer_file(
                mart.read(), options.out, population, held_month(mart), options.parts
            )
        log.info("Wrote %s", destination)


def _archive(run: Invocation) -> None:
    """Backfill the archive with the importer rows for all months. With --month, restate only that month."""
    for population in run.options.only:
        archive = MartArchive(run.warehouse, population)
        if run.options.month:
            archive.restate(run.model, run.options.month)
        else:
            archive.backfill(run.model)


def _resolve_table_name(tables: dict[str, SourceTable], name: str) -> str:
    return tables[name].name if name in tables else name


def register(add_command: AddCommand) -> None:
    add_command("refresh", _refresh, WAREHOUSE, INPUTS, EXTRAS, MONTH, POPULATION)
    add_command("sync", _sync, WAREHOUSE, INPUTS, EXTRAS)
    add_command("seed", _seed, WAREHOUSE, INPUTS)
    add_command("check", _check, WAREHOUSE, MONTH, POPULATION)

    command = add_command("build", _build, WAREHOUSE, MONTH, POPULATION)
    command.add_argument(
        "--skip-checks",
        action="store_true",
        help="publish whatever the checks would say",
    )

    command = add_command("export", _export, WAREHOUSE, POPULATION)
    destination = command.add_mutually_exclusive_group(required=True)
    destination.add_argument("--out", help="folder that receives <population>_<mm>.csv")
    destination.add_argument("--to-db", metavar="FILE", help=_TARGET_HELP)
    command.add_argument("--parts", type=int, help="number of files in each export")

    add_command("archive", _archive, WAREHOUSE, MONTH, POPULATION)

    command = add_command("replicate", _replicate, INPUTS, EXTRAS, RULES)
    command.add_argument("--to-db", required=True, metavar="FILE", help=_TARGET_HELP)

    command = add_command("almanac", _almanac)
    command.add_argument(
        "--latitude",
        type=float,
        required=True,
        help="in degrees, negative for the south",
    )
    command.add_argument(
        "--seeds", required=True, help="folder that receives darkness_daily.csv"
    )

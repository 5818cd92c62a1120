"""Shared CLI options and the runtime objects built from them."""

import json
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from inspect import getdoc
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from duskwatt.functions.dates import report_month
from duskwatt.operators.marts import POPULATIONS
from duskwatt.plans.extracts import BILLING_EXTRACTS, Extract
from duskwatt.plans.model import LightingModel
from duskwatt.rules import DEFAULT_RULES, Rules
from duskwatt.schemas import SEEDS
from duskwatt.sources.csv_files import csv_seeds
from duskwatt.sources.jdbc import Database, SourceTable
from duskwatt.sources.tables import folder_sources
from duskwatt.sources.warehouse import Warehouse

# Registers a subcommand from its name, action and parent parsers. Returns its parser for adding more options.
AddCommand = Callable[..., ArgumentParser]

RULES, INPUTS, EXTRAS, MONTH, POPULATION, BUCKETS, RESULT = (
    ArgumentParser(add_help=False) for _ in range(7)
)

RULES.add_argument(
    "--equipment-prefix",
    default=DEFAULT_RULES.equipment_prefix,
    help="how ids of lights start",
)
RULES.add_argument(
    "--match-case",
    action="store_true",
    help="let case count when ids and codes are matched",
)

WAREHOUSE = ArgumentParser(add_help=False, parents=[RULES])
WAREHOUSE.add_argument(
    "--warehouse", required=True, help="root folder of the warehouse"
)
WAREHOUSE.add_argument(
    "--schema-prefix", default="", help="put before the names of its catalog schemas"
)

INPUTS.add_argument(
    "--data", help="folder of Parquet tables, for each input that has no other source"
)
INPUTS.add_argument(
    "--billing-db", metavar="FILE", help="JSON file that describes the billing database"
)
INPUTS.add_argument(
    "--seeds", help=f"folder with {', '.join(f'{name}.csv' for name in SEEDS)}"
)
INPUTS.add_argument(
    "--called",
    nargs=2,
    action="append",
    metavar=("NAME", "OTHER"),
    help="a seed file or column has another name",
)

EXTRAS.add_argument(
    "--carry",
    nargs=3,
    action="append",
    metavar=("TABLE", "COLUMN", "SQL"),
    help="fill one more column of a raw table",
)

MONTH.add_argument("--month", type=report_month, help="report month, 1 to 12")
POPULATION.add_argument(
    "--only",
    nargs=1,
    choices=POPULATIONS,
    default=POPULATIONS,
    help="just one population",
)
BUCKETS.add_argument(
    "--buckets",
    type=int,
    help="parts of a new table that is updated by key; by default by its size",
)

RESULT.add_argument("--out", help="new folder for the whole result as Parquet")
RESULT.add_argument(
    "--show",
    type=int,
    default=20,
    metavar="ROWS",
    help="rows to print if there is no --out",
)


def add_command(
    commands, name: str, action: Callable, *shared: ArgumentParser
) -> ArgumentParser:
    command = commands.add_parser(
        name, parents=shared, help=getdoc(action), description=getdoc(action)
    )
    command.set_defaults(action=action)
    return command


def read_database_config(config_path: str) -> tuple[Database, dict[str, SourceTable]]:
    """Read database and table settings from JSON, expanding `${NAME}` environment variables in properties."""
    config = json.loads(Path(config_path).read_text(encoding="utf-8"))
    properties = {
        name: os.path.expandvars(value)
        for name, value in config.get("properties", {}).items()
    }
    tables = {
        name: SourceTable(**table) for name, table in config.get("tables", {}).items()
    }
    return Database(config["url"], properties), tables


@dataclass
class Invocation:
    """The Spark session and parsed options for one CLI command."""

    spark: SparkSession
    options: Namespace

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse, self.options.schema_prefix)

    @cached_property
    def rules(self) -> Rules:
        return Rules(
            equipment_prefix=self.options.equipment_prefix,
            ignore_case=not self.options.match_case,
        )

    @cached_property
    def extracts(self) -> list[Extract]:
        by_table = {extract.table: extract for extract in BILLING_EXTRACTS}
        for table, column, expression in self.options.carry or ():
            if table not in by_table:
                raise SystemExit(
                    f"--carry needs one of {', '.join(by_table)}, not {table}"
                )
            by_table[table] = by_table[table].with_column(column, expression)
        return list(by_table.values())

    @cached_property
    def model(self) -> LightingModel:
        """The lighting model built from the current raw layer."""
        return LightingModel.from_warehouse(self.warehouse, self.rules)

    def source(self, name: str) -> DataFrame:
        """Read an input table for the monthly run from its configured source."""
        options = self.options
        if name in SEEDS and options.seeds:
            return csv_seeds(self.spark, options.seeds, **dict(options.called or ()))(
                name
            )
        if name not in SEEDS and options.billing_db:
            database, tables = read_database_config(options.billing_db)
            return database.sources(self.spark, **tables)(name)
        if not options.data:
            raise SystemExit(
                f"No source for {name}: give --data or {'--seeds' if name in SEEDS else '--billing-db'}"
            )
        return folder_sources(self.spark, options.data)(name)

    def deliver(self, result: DataFrame) -> None:
        if self.options.out:
            result.write.parquet(self.options.out)
        else:
            result.show(self.options.show, truncate=False)

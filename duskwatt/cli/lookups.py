"""Read-only commands."""

from datetime import date, datetime
from inspect import signature

from duskwatt.catalog import named_queries
from duskwatt.cli.options import MONTH, RESULT, WAREHOUSE, AddCommand, Invocation
from duskwatt.functions.dates import report_month
from duskwatt.operators.staging import SELECT_LISTS
from duskwatt.plans.checks import CHECKS
from duskwatt.plans.layers import publish_layers
from duskwatt.sources.warehouse import RAW

_CHECKS = {check.name: check for check in CHECKS}
_QUERY_PARAMETERS = ("month", "year", "as_of", "run_at")


def _failures(run: Invocation) -> None:
    """Output the rows that caused a check failure or warning."""
    run.deliver(
        _CHECKS[run.options.check].failing_rows(
            run.model, report_month(run.options.month)
        )
    )


def _sql(run: Invocation) -> None:
    """Query the warehouse's tables and, once the raw layer is loaded, staging.* and intermediate.*."""
    run.warehouse.open_tables()
    if all(run.warehouse.table(RAW, name).exists for name in SELECT_LISTS):
        publish_layers(run.warehouse, run.rules)
    run.deliver(run.spark.sql(run.options.statement))


def _superseded(run: Invocation) -> None:
    """List paths no longer referenced by any table, for a retention job to clean up while no other job is running."""
    for path in run.warehouse.superseded():
        print(path)


def _query(run: Invocation) -> None:
    """Run a named query over a data folder."""
    query = named_queries()[run.options.name]
    query_params = {
        name: value
        for name in _QUERY_PARAMETERS
        if (value := getattr(run.options, name)) is not None
    }
    if unsupported_params := query_params.keys() - signature(query).parameters.keys():
        raise SystemExit(
            f"{run.options.name} does not depend on {', '.join(sorted(unsupported_params))}"
        )
    run.deliver(query(run.spark, run.options.data, **query_params))


def register(add_command: AddCommand) -> None:
    add_command("failures", _failures, WAREHOUSE, MONTH, RESULT).add_argument(
        "check", choices=_CHECKS
    )
    add_command("sql", _sql, WAREHOUSE, RESULT).add_argument("statement")
    add_command("superseded", _superseded, WAREHOUSE)

    command = add_command("query", _query, MONTH, RESULT)
    command.add_argument(
        "name",
        choices=named_queries(),
        metavar="name",
        help="see the `queries` command",
    )
    command.add_argument("--data", required=True, help="folder of Parquet tables")
    command.add_argument("--year", type=int, help="the year to look back on")
    command.add_argument(
        "--as-of",
        type=date.fromisoformat,
        metavar="DATE",
        help="the day of the snapshot",
    )
    command.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="when the monthly run started",
    )

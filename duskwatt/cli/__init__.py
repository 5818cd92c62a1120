"""Command-line interface. Exits with status 1 if a load is rejected or a check fails."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial
from inspect import getdoc

from duskwatt.catalog import named_queries
from duskwatt.cli import between_runs, lookups, monthly
from duskwatt.cli.options import Invocation, add_command
from duskwatt.plans.refresh import RunFailedError
from duskwatt.session import start_session
from duskwatt.sources.scratch import release_scratch

log = logging.getLogger("duskwatt")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="duskwatt", description="Monthly energy estimates for unmetered lighting."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (monthly, between_runs, lookups):
        module.register(partial(add_command, subparsers))
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        action=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.action is None:
        for name, query in named_queries().items():
            print(f"{name:32} {getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = start_session()
    try:
        options.action(Invocation(spark, options))
    except RunFailedError as error:
        log.error("The run failed: %s", error)
        return 1
    finally:
        release_scratch(spark)
    return 0

"""Orchestration of the monthly pipeline run."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from duskwatt.functions.dates import report_month
from duskwatt.operators.marts import POPULATIONS, RENTAL
from duskwatt.plans.checks import FAIL, CheckResult, run_checks
from duskwatt.plans.extracts import BILLING_EXTRACTS, Extract
from duskwatt.plans.layers import publish_layers
from duskwatt.plans.model import LightingModel
from duskwatt.plans.sync import (
    REJECTED,
    Load,
    Progress,
    load_seeds,
    log_progress,
    sync_billing,
)
from duskwatt.rules import DEFAULT_RULES, Rules
from duskwatt.session import run_concurrently
from duskwatt.sources.tables import Sources
from duskwatt.sources.warehouse import MARTS, Draft, Table, Warehouse, drafting

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outcome:
    """Result of a pipeline run or one of its steps."""

    month: int | None = None
    loads: Sequence[Load] = ()
    checks: Sequence[CheckResult] = ()
    published: Sequence[str] = ()

    def failed_checks(self, population: str | None = None) -> list[str]:
        failed = [result.check for result in self.checks if result.status == FAIL]
        return [
            check.name for check in failed if population in (None, check.population)
        ]

    @property
    def problems(self) -> list[str]:
        """Error messages for rejected loads and failed checks. Warnings are excluded."""
        load_errors = [
            f"the load of {load.table} was rejected"
            for load in self.loads
            if load.status == REJECTED
        ]
        return load_errors + [
            f"the check {name} failed" for name in self.failed_checks()
        ]

    def or_raise(self) -> "Outcome":
        if self.problems:
            raise RunFailedError(self)
        return self


class RunFailedError(Exception):
    """Raised when a load is rejected or a check fails. Unaffected steps still complete; see `outcome`."""

    def __init__(self, outcome: Outcome):
        super().__init__("; ".join(outcome.problems))
        self.outcome = outcome


def mart_name(population: str) -> str:
    return f"{population}_mart"


def mart_table(warehouse: Warehouse, population: str) -> Table:
    return warehouse.table(MARTS, mart_name(population))


def held_month(mart: Table) -> int:
    """Return a published mart's report month from its table properties, since the rows have no month column."""
    return mart.properties["month"]


def publish_mart(
    warehouse: Warehouse, model: LightingModel, population: str, month: int | str
) -> Table:
    """Recreate one mart without running data quality checks."""
    month = report_month(month)
    table = mart_table(warehouse, population)
    table.recreate(model.mart(population, month), month=month)
    return table


def verify(
    model: LightingModel,
    month: int | str | None = None,
    populations: Sequence[str] = POPULATIONS,
) -> Outcome:
    """Run the data quality checks without publishing.

    Raises:
        RunFailedError: An error-severity check failed. Warnings do not raise.
    """
    month = report_month(month)
    return Outcome(month, checks=run_checks(model, month, populations)).or_raise()


def build(
    warehouse: Warehouse,
    model: LightingModel,
    month: int | str | None = None,
    populations: Sequence[str] = POPULATIONS,
    progress: Progress = log_progress,
) -> Outcome:
    """Run the data quality checks and recreate each mart that passes. Marts that fail are left unchanged.

    Uses write-audit-publish: new rows are written while the checks run and become visible only after they pass.

    Raises:
        RunFailedError: A check failed. Any unaffected population's mart is still published.
    """
    month = report_month(month)
    with drafting() as write_draft:

        def write_and_audit(population: str) -> tuple[Draft, list[CheckResult]]:
            population_model = (
                model.with_stored_rentals() if population == RENTAL else model
            )
            draft, results = run_concurrently(
                warehouse.spark,
                lambda: write_draft(
                    mart_table(warehouse, population),
                    population_model.mart(population, month),
                ),
                lambda: run_checks(population_model, month, [population]),
            )
            if not draft.row_count:
                log.warning(
                    "No %s light has a row for month %d: is the darkness profile complete?",
                    population,
                    month,
                )
            return draft, results

        audited = run_concurrently(
            warehouse.spark,
            *(partial(write_and_audit, population) for population in populations),
        )
        outcome = Outcome(
            month, checks=[result for _, results in audited for result in results]
        )
        passing_populations = [
            population
            for population in populations
            if not outcome.failed_checks(population)
        ]
        for population, (draft, _) in zip(populations, audited, strict=True):
            if population in passing_populations:
                draft.publish(month=month)
                progress(mart_name(population))
    return replace(outcome, published=passing_populations).or_raise()


def refresh(
    warehouse: Warehouse,
    sources: Sources,
    month: int | str | None = None,
    run_at: datetime | None = None,
    populations: Sequence[str] = POPULATIONS,
    rules: Rules = DEFAULT_RULES,
    progress: Progress = log_progress,
    extracts: Sequence[Extract] = BILLING_EXTRACTS,
) -> Outcome:
    """Replicate billing, reload the lookups and inventory, register the views, run the checks and publish the marts.

    `month` defaults to the month in which the run started. Each table is overwritten atomically, so a run
    interrupted at any point can be recovered by rerunning it.

    Raises:
        RunFailedError: A load was rejected, which blocks both marts, or a check failed.
    """
    month = report_month(month, run_at)
    loads, _ = run_concurrently(
        warehouse.spark,
        partial(sync_billing, warehouse, sources, extracts, rules, progress),
        partial(load_seeds, warehouse, sources),
    )
    Outcome(month, loads).or_raise()
    model = LightingModel.from_warehouse(warehouse, rules)
    build_outcome, _ = run_concurrently(
        warehouse.spark,
        partial(outcome_of, build, warehouse, model, month, populations, progress),
        partial(publish_layers, warehouse, rules),
    )
    return replace(build_outcome, loads=loads).or_raise()


def outcome_of(job: Callable[..., Outcome], *arguments, **options) -> Outcome:
    """Run `verify`, `build` or `refresh` and return its outcome for reporting instead of raising `RunFailedError`."""
    try:
        return job(*arguments, **options)
    except RunFailedError as exc:
        return exc.outcome

"""The pipeline's nine data quality checks. A failed error-severity check blocks its population's mart."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskwatt.functions.columns import total
from duskwatt.operators.estimates import expand_months
from duskwatt.operators.joins import union_all
from duskwatt.operators.marts import POPULATIONS, RENTAL, STREET
from duskwatt.operators.quality import (
    check_not_null,
    check_unique,
    check_unique_combination,
)
from duskwatt.operators.rates import PAIR_KEY_COLUMNS, with_pair_keys
from duskwatt.plans.model import LightingModel

log = logging.getLogger(__name__)

ERROR, WARN = "error", "warn"
PASS, FAIL = "pass", "fail"

# Returns the rows that fail a check, given the model and the report month.
FailingRows = Callable[[LightingModel, int], DataFrame]


@dataclass(frozen=True)
class Check:
    name: str
    population: str
    severity: str
    failing_rows: FailingRows


@dataclass(frozen=True)
class CheckResult:
    check: Check
    failures: int

    @property
    def status(self) -> str:
        if not self.failures:
            return PASS
        return FAIL if self.check.severity == ERROR else WARN


def _not_null_check(table: str, column: str) -> FailingRows:
    return lambda model, month: check_not_null(model.staged(table), column)


def _missing_estimate_check(population: str) -> FailingRows:
    return lambda model, month: check_not_null(
        model.monthly_kwh(population, month), "est_kwh"
    )


def _find_duplicate_equipment(model: LightingModel, month: int) -> DataFrame:
    return check_unique(model.staged("equipment"), "equipment_id", model.rules)


def _find_monthly_duplicates(
    model: LightingModel, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Find duplicate keys first and expand only those by month, since duplicates are the same in every month."""
    duplicates_df = expand_months(
        check_unique_combination(df, key_columns, model.rules), model.darkness()
    )
    return duplicates_df.select(*key_columns, "month_num", "row_count")


def find_duplicate_rentals(model: LightingModel) -> DataFrame:
    """Return the location, equipment and month combinations with more than one estimate."""
    return _find_monthly_duplicates(
        model, model.rentals, ["location_id", "equipment_id"]
    )


def find_duplicate_street_lights(model: LightingModel) -> DataFrame:
    """Return the light and month combinations with more than one estimate."""
    return _find_monthly_duplicates(model, model.street_lights, ["object_id_1"])


CHECKS = (
    Check(
        "connections_location",
        RENTAL,
        ERROR,
        _not_null_check("connections", "location_id"),
    ),
    Check(
        "connections_equipment",
        RENTAL,
        ERROR,
        _not_null_check("connections", "equipment_id"),
    ),
    Check("equipment_id", RENTAL, ERROR, _not_null_check("equipment", "equipment_id")),
    Check("equipment_unique", RENTAL, ERROR, _find_duplicate_equipment),
    Check(
        "history_equipment",
        RENTAL,
        ERROR,
        _not_null_check("rate_history", "equipment_id"),
    ),
    Check(
        "rental_grain",
        RENTAL,
        ERROR,
        lambda model, month: find_duplicate_rentals(model),
    ),
    Check(
        "street_grain",
        STREET,
        ERROR,
        lambda model, month: find_duplicate_street_lights(model),
    ),
    Check("rental_kwh", RENTAL, WARN, _missing_estimate_check(RENTAL)),
    Check("street_kwh", STREET, WARN, _missing_estimate_check(STREET)),
)


def _count_rental_failures(model: LightingModel, month: int) -> DataFrame:
    """Count `rental_grain` and `rental_kwh` failures, one column each, running the billing joins only once."""
    by_pair = with_pair_keys(model.rentals, model.rules).groupBy(PAIR_KEY_COLUMNS)
    has_null_input = F.isnull("wattage") | F.isnull("fixed_mult")
    counts = by_pair.agg(
        F.count("*").alias("rows"), F.count_if(has_null_input).alias("gaps")
    )
    totals = counts.agg(
        F.count_if(F.col("rows") > 1).alias("repeats"),
        *(total(c).alias(c) for c in ("rows", "gaps"))
    )
    missing_estimates = F.when(
        F.col("month_num") == month, F.nvl2("ticks", "gaps", "rows")
    )
    monthly_totals = expand_months(totals, model.darkness())
    return monthly_totals.agg(
        total("repeats").alias("rental_grain"),
        total(missing_estimates).alias("rental_kwh"),
    )


def count_failures(
    model: LightingModel, month: int, populations: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Return the `name` and `failures` count of each check for the given populations."""
    count_dfs = [_count_rental_failures(model, month)] if RENTAL in populations else []
    counted_checks = [name for df in count_dfs for name in df.columns]
    for check in CHECKS:
        if check.population in populations and check.name not in counted_checks:
            count_dfs.append(
                check.failing_rows(model, month).agg(F.count("*").alias(check.name))
            )
    return union_all(df.unpivot([], None, "name", "failures") for df in count_dfs)


def run_checks(
    model: LightingModel, month: int, populations: Sequence[str] = POPULATIONS
) -> list[CheckResult]:
    """Run the checks for the given populations in one Spark action. Each check is evaluated independently."""
    checks = [check for check in CHECKS if check.population in populations]
    failure_counts = dict(count_failures(model, month, populations).collect())
    results = [CheckResult(check, failure_counts[check.name]) for check in checks]
    for result in results:
        level = {PASS: logging.INFO, WARN: logging.WARNING, FAIL: logging.ERROR}[
            result.status
        ]
        log.log(
            level,
            "Check %s: %s, %d failures",
            result.check.name,
            result.status,
            result.failures,
        )
    return results

"""End-to-end estimation model, built from lazy DataFrames over the six staged inputs."""

from collections.abc import Callable
from copy import copy
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from duskwatt.operators import estimates, rates
from duskwatt.operators.marts import RENTAL, filter_report_month, importer_fields
from duskwatt.operators.staging import stage
from duskwatt.plans.extracts import build_raw_rows
from duskwatt.rules import DEFAULT_RULES, Rules
from duskwatt.sources.scratch import materialize
from duskwatt.sources.tables import Sources, folder_sources
from duskwatt.sources.warehouse import RAW, Warehouse


class LightingModel:
    """Composes the operators into lazily evaluated DataFrames. Inputs are opened only when a result needs them."""

    def __init__(
        self, read_staged: Callable[[str], DataFrame], rules: Rules = DEFAULT_RULES
    ):
        self.staged = cache(read_staged)
        self.rules = rules

    @classmethod
    def from_sources(
        cls, sources: Sources, rules: Rules = DEFAULT_RULES
    ) -> "LightingModel":
        """Build a model directly from the sources, bypassing the warehouse and its load constraints."""
        return cls(
            lambda name: stage(name, build_raw_rows(sources, name, rules)), rules
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, inventory: str = "street_lights"
    ) -> "LightingModel":
        return cls.from_sources(folder_sources(spark, data_dir, inventory))

    @classmethod
    def from_warehouse(
        cls, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
    ) -> "LightingModel":
        return cls(lambda name: stage(name, warehouse.table(RAW, name).read()), rules)

    @cached_property
    def connection_info(self) -> DataFrame:
        billing_dfs = [
            self.staged(name) for name in ("connections", "equipment", "rate_history")
        ]
        return rates.connection_info(*billing_dfs, self.rules)

    @cached_property
    def rentals(self) -> DataFrame:
        """`connection_info` enriched with each connection's lamp wattage."""
        return estimates.lookup_wattage(
            self.connection_info, self.staged("rate_wattage"), self.rules
        )

    @cached_property
    def street_lights(self) -> DataFrame:
        """The staged inventory, filtered to street-light subtypes."""
        return estimates.filter_subtype(self.staged("street_lights"), self.rules)

    def darkness(self, month: int | None = None) -> DataFrame:
        """Return darkness hours per month. Pass `month` to filter early and avoid estimating the other months."""
        daily_df = self.staged("darkness_daily")
        return estimates.darkness_monthly(
            daily_df if month is None else filter_report_month(daily_df, month)
        )

    def rental_monthly_kwh(self, month: int | None = None) -> DataFrame:
        return estimates.estimate_rentals(self.rentals, self.darkness(month)).select(
            estimates.RENTAL_MONTHLY_KWH
        )

    def street_monthly_kwh(self, month: int | None = None) -> DataFrame:
        estimates_df = estimates.estimate_street_lights(
            self.street_lights, self.darkness(month), self.rules
        )
        return estimates_df.select(estimates.STREET_MONTHLY_KWH)

    def monthly_kwh(self, population: str, month: int | None = None) -> DataFrame:
        return (
            self.rental_monthly_kwh(month)
            if population == RENTAL
            else self.street_monthly_kwh(month)
        )

    def mart(self, population: str, month: int) -> DataFrame:
        """Return one month of a population's estimates in its importer's schema."""
        return self.monthly_kwh(population, month).select(importer_fields(population))

    def with_staged(self, **overrides: DataFrame) -> "LightingModel":
        """Return a new model with the given staged inputs overridden."""
        return LightingModel(
            lambda name: overrides[name] if name in overrides else self.staged(name),
            self.rules,
        )

    def with_stored_rentals(self) -> "LightingModel":
        """Return a copy with `rentals` materialized, so multiple actions do not recompute the billing joins."""
        materialized_model = copy(self)
        materialized_model.rentals = materialize(self.rentals)
        return materialized_model

"""Incremental rental mart updates from the billing change log, and corrections for late-arriving changes.

A change at one location determines which rate history rows apply, so it can alter the rate at every other location
where the equipment is active. Both jobs therefore process all rows of the affected equipment, and no other equipment.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duskwatt.changes.connections import (
    CHANGE_ORDER,
    has_both_ids,
    is_delete,
    filter_newer_changes,
    get_quarantine_table,
    get_latest_changes,
    apply_latest_changes,
)
from duskwatt.functions.dates import report_month, utc_timestamp_literal
from duskwatt.functions.text import left_chars
from duskwatt.operators.conform import conform_connections, filter_prefix, truncated_key
from duskwatt.operators.estimates import estimate_rentals, lookup_wattage
from duskwatt.operators.joins import splittable_join, union_all
from duskwatt.operators.marts import (
    RENTAL,
    compute_corrections,
    field_names,
    importer_fields,
)
from duskwatt.operators.rates import (
    PAIR_KEY_COLUMNS,
    current_rates,
    join_current_rate,
    latest_rate,
    with_pair_keys,
)
from duskwatt.plans.model import LightingModel
from duskwatt.rules import DEFAULT_RULES, Rules
from duskwatt.schemas import STATUS_WIDTH
from duskwatt.session import run_concurrently
from duskwatt.sources.partitioned import (
    KeyedTable,
    StagedUpdates,
    estimate_bucket_count,
)
from duskwatt.sources.scratch import materialize
from duskwatt.sources.tables import Sources
from duskwatt.sources.warehouse import LIVE, Warehouse

# Changes identify a pair by its full ids, while the estimate uses the truncated ids in `PAIR_KEY_COLUMNS`.
_BILLED_PAIR_KEYS = ["billed_location", "billed_equipment"]
_EQUIPMENT_KEYS = ["equipment_key"]

_KEYS_SCHEMA = "billed_location string, billed_equipment string, equipment_key string"
_HISTORY_SCHEMA = "location_key string, equipment_key string, connect_seq int, own_rate string, no_history boolean"
_CONNECTIONS_SCHEMA = (
    f"billed_location string, billed_equipment string, {_HISTORY_SCHEMA}, rate1 string, location_id string,"
    " equipment_id string, connection_date date, disconnection_date date, fixed_mult int, is_active boolean,"
    " is_edited boolean, changed_at timestamp_ntz, change_id long"
)


class _AffectedEquipment:
    """The equipment referenced by a set of changes, keyed by the truncated id that the estimate uses."""

    def __init__(self, changes: DataFrame, rules: Rules):
        self._rules = rules
        self._keys = materialize(
            changes.filter(has_both_ids()).select(self._key("equipment_id")).distinct()
        )

    def among(self, billing_df: DataFrame) -> DataFrame:
        keyed_df = billing_df.select("*", self._key("equipment_id"))
        return splittable_join(keyed_df, self._keys, ["named"], "semi").drop("named")

    def _key(self, id_column: str) -> Column:
        return truncated_key(id_column, self._rules).alias("named")


def _get_latest_history_per_pair(history_df: DataFrame, rules: Rules) -> DataFrame:
    """Return the latest staged history row per pair. Older rows never set the rate, whichever pairs are active."""
    return latest_rate(
        with_pair_keys(history_df, rules), per=PAIR_KEY_COLUMNS
    ).selectExpr(
        "location_key AS location_id",
        "equipment_key AS equipment_id",
        "connect_seq",
        "rate1",
    )


def _equipment_rates(connections: DataFrame) -> DataFrame:
    pair_rates_df = connections.filter("is_active").selectExpr(
        *PAIR_KEY_COLUMNS, "connect_seq", "own_rate AS rate1", "no_history"
    )
    return current_rates(pair_rates_df)


class LiveRentalMart:
    """One month's rental mart, stored as `live.rental_mart_<mm>` and updated incrementally from batches of changes.

    State tables hold the equipment classes, each pair's latest rate, and the active or edited connections with their
    equipment's current rate. All tables share the same bucketing by equipment, and a batch reads only the affected
    buckets. It recomputes the changed pairs, and other locations only if their equipment's rate has changed.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        sources: Sources,
        month: int | None,
        rules: Rules = DEFAULT_RULES,
    ):
        self.spark = warehouse.spark
        self.sources = sources
        self.month = report_month(month)
        self.rules = rules
        self._inputs = LightingModel.from_sources(sources, rules)
        name = f"rental_mart_{self.month:02d}"
        fields = field_names(RENTAL)

        def make_table(suffix: str, schema_ddl: str, keys: list[str]) -> KeyedTable:
            path = warehouse.path(LIVE, name + suffix)
            return KeyedTable(
                self.spark,
                path,
                StructType.fromDDL(schema_ddl),
                keys,
                bucket_by=_EQUIPMENT_KEYS,
            )

        self._mart = make_table(
            "",
            "".join(f"{field} string, " for field in fields) + _KEYS_SCHEMA,
            _BILLED_PAIR_KEYS,
        )
        self._mart.list_with(partial(warehouse.list_parts, LIVE, name), len(fields))
        self._connections = make_table(
            "_connections", _CONNECTIONS_SCHEMA, _BILLED_PAIR_KEYS
        )
        self._history = make_table("_history", _HISTORY_SCHEMA, PAIR_KEY_COLUMNS)
        self._classes = make_table(
            "_classes", "equipment_key string, equip_class string", _EQUIPMENT_KEYS
        )
        self.set_aside = get_quarantine_table(warehouse, name)

    def start(self, buckets: int | None = None) -> None:
        """Run the initial full load of the mart and its state tables. Only this method reads the billing tables."""
        billing_df = filter_prefix(self.sources("billing_connections"), self.rules)
        buckets = buckets or estimate_bucket_count(billing_df)
        latest_rates_df = latest_rate(
            with_pair_keys(self._inputs.staged("rate_history"), self.rules),
            per=PAIR_KEY_COLUMNS,
        )
        history_df = latest_rates_df.selectExpr(
            "*", "rate1 AS own_rate", "false AS no_history"
        )
        classes_df = self._inputs.staged("equipment").withColumn(
            "equipment_key", self.rules.key("equipment_id")
        )
        run_concurrently(
            self.spark,
            lambda: self._history.overwrite(history_df, buckets),
            lambda: self._classes.overwrite(classes_df, buckets),
        )
        inserts_df = billing_df.selectExpr(
            "*",
            "'insert' AS change_type",
            "CAST(NULL AS timestamp_ntz) AS changed_at",
            "bigint(NULL) AS change_id",
        )
        active_df = self._with_own_rate(
            self._as_stored(inserts_df, False).filter("is_active"), self._history.read()
        )
        self._connections.overwrite(
            join_current_rate(active_df, _equipment_rates(active_df)), buckets
        )
        self._mart.overwrite(
            self._estimate(self._connections.read(), self._classes.read()), buckets
        )

    def apply(self, batch_id: int, changes: DataFrame) -> None:
        """Apply a batch, quarantining changes with a missing id in `set_aside`. If interrupted, rerun the batch."""
        if not self._mart.folder.current():
            raise ValueError("The mart must be started from the billing tables first")
        changes = filter_prefix(changes, self.rules)
        run_concurrently(
            self.spark,
            lambda: self._merge(
                self._as_stored(get_latest_changes(changes, self.rules), True)
            ),
            lambda: self.set_aside.replace_part(
                batch_id, changes.filter(~has_both_ids())
            ),
        )

    def read(self) -> DataFrame:
        return self._mart.read().select(field_names(RENTAL))

    def _merge(self, latest_changes_df: DataFrame) -> None:
        state_table = self._connections
        with state_table.staged(latest_changes_df) as batch:
            newer_df = filter_newer_changes(
                batch.rows,
                state_table.matching(batch).filter("is_edited"),
                _BILLED_PAIR_KEYS,
            )
            with (
                state_table.staged(
                    self._with_own_rate(newer_df, self._history.matching(batch))
                ) as updates,
                state_table.staged(self._restated(updates)) as restated,
            ):
                # Write the connections last: until they are replaced, retrying the batch recomputes the same rows.
                self._mart.replace(
                    restated,
                    self._estimate(restated.rows, self._classes.matching(restated)),
                )
                state_table.replace(restated, restated.rows)

    def _restated(self, updates: StagedUpdates) -> DataFrame:
        """Return the updated connections and any others whose rate changes as a result, with their current rates."""
        affected_df = self._connections.matching(updates, _EQUIPMENT_KEYS).filter(
            "is_active"
        )
        unedited_df = updates.filter(affected_df, _BILLED_PAIR_KEYS, "anti").selectExpr(
            "* EXCEPT (rate1)", "struct(rate1) AS before"
        )
        combined_df = union_all([updates.rows, unedited_df])
        return join_current_rate(combined_df, _equipment_rates(combined_df)).filter(
            "NOT before <=> struct(rate1)"
        )

    def _as_stored(self, changes: DataFrame, is_edited: bool) -> DataFrame:
        is_active = ~is_delete() & self.rules.is_active(
            left_chars("connection_status", STATUS_WIDTH)
        )
        extra_columns = [
            self.rules.key("location_id").alias("billed_location"),
            self.rules.key("equipment_id").alias("billed_equipment"),
            is_active.alias("is_active"),
            F.lit(is_edited).alias("is_edited"),
            *map(F.col, CHANGE_ORDER),
        ]
        return with_pair_keys(conform_connections(changes, extra_columns), self.rules)

    @staticmethod
    def _with_own_rate(connections: DataFrame, history_df: DataFrame) -> DataFrame:
        return splittable_join(
            connections, history_df, PAIR_KEY_COLUMNS, "left"
        ).fillna({"no_history": True})

    def _estimate(self, connections: DataFrame, classes_df: DataFrame) -> DataFrame:
        with_class_df = splittable_join(
            connections.filter("is_active"), classes_df, _EQUIPMENT_KEYS, "left"
        )
        rentals_df = lookup_wattage(
            with_class_df, self._inputs.staged("rate_wattage"), self.rules
        )
        estimates_df = estimate_rentals(rentals_df, self._inputs.darkness(self.month))
        return estimates_df.select(
            *importer_fields(RENTAL), *_BILLED_PAIR_KEYS, *_EQUIPMENT_KEYS
        )


def late_corrections(
    sources: Sources, changes: DataFrame, run_at: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute corrections to a run's rental mart for changes made by `run_at` but posted after it.

    `sources` must provide the billing snapshot from the start of the change log.
    """
    changes, inputs = filter_prefix(changes, rules), LightingModel.from_sources(
        sources, rules
    )
    changed_by_run, posted_by_run = (
        F.col(name) <= utc_timestamp_literal(run_at)
        for name in ("changed_at", "posted_at")
    )
    affected = _AffectedEquipment(
        changes.filter(changed_by_run & ~posted_by_run), rules
    )
    model = inputs.with_staged(
        equipment=affected.among(inputs.staged("equipment")),
        rate_history=materialize(
            _get_latest_history_per_pair(
                affected.among(inputs.staged("rate_history")), rules
            )
        ),
    )
    snapshot_df, changes = affected.among(
        filter_prefix(sources("billing_connections"), rules)
    ), affected.among(changes)

    def build_mart(change_filter: Column) -> DataFrame:
        connections = apply_latest_changes(
            snapshot_df, get_latest_changes(changes.filter(change_filter), rules), rules
        )
        return model.with_staged(connections=conform_connections(connections)).mart(
            RENTAL, report_month(None, run_at)
        )

    return compute_corrections(
        build_mart(posted_by_run), build_mart(posted_by_run | changed_by_run)
    )

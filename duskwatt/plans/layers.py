"""Catalog views for the steps between the raw tables and the marts, so analysts can query them in SQL.

Catalog views must be defined in SQL, so these queries mirror the query plan of `LightingModel`: rate history is
pre-aggregated before the shuffle, rates are joined to connections on a salted key, and the months are collected
into a single array.
"""

from duskwatt.functions.energy import TICKS_PER_HOUR
from duskwatt.operators.estimates import RENTAL_MONTHLY_KWH, STREET_MONTHLY_KWH
from duskwatt.operators.joins import salt_sql
from duskwatt.operators.rates import CONNECTION_INFO
from duskwatt.operators.staging import SELECT_LISTS
from duskwatt.plans.model import LightingModel
from duskwatt.rules import DEFAULT_RULES, Rules
from duskwatt.sources.warehouse import (
    INTERMEDIATE,
    RAW,
    STAGING,
    Warehouse,
    sql_literal,
)

VIEWS = [
    *((STAGING, name) for name in SELECT_LISTS),
    (INTERMEDIATE, "connection_info"),
    (INTERMEDIATE, "darkness_monthly"),
    (INTERMEDIATE, "rental_monthly_kwh"),
    (INTERMEDIATE, "street_monthly_kwh"),
]


def _intermediate_queries(views: dict[str, str], rules: Rules) -> dict[str, str]:
    def normalize(expr: str) -> str:
        return f"lower(rtrim({expr}))" if rules.ignore_case else f"rtrim({expr})"

    def isin(column: str, *values: str) -> str:
        return (
            " OR ".join(
                f"{normalize(column)} = {normalize(sql_literal(value))}"
                for value in values
            )
            or "false"
        )

    pair_keys = f"{normalize('location_id')} AS location_key, {normalize('equipment_id')} AS equipment_key"
    months = (
        f"inline((SELECT collect_list(struct(*)) FROM {views['darkness_monthly']}))"
    )
    nameplate_kwh = "monthly_darkness_hours * 0.001 * wattage"
    measured_kwh = f"kwh_hr * (bigint(monthly_darkness_hours * {TICKS_PER_HOUR}) / {TICKS_PER_HOUR})"
    return {
        "connection_info": f"""
            WITH active AS (
                SELECT *, {pair_keys} FROM {views["connections"]} WHERE {isin("connection_status", rules.active_status)}
            ), history AS (
                SELECT {pair_keys}, connect_seq, rate1, false AS no_history
                FROM {views["rate_history"]} WHERE location_id IS NOT NULL
                UNION ALL SELECT location_key, equipment_key, NULL, NULL, true FROM active
            ), own_rates AS (
                SELECT location_key, equipment_key,
                    min((no_history, isnull(connect_seq), ~connect_seq, location_key, isnull(rate1), rate1)) AS newest
                FROM history
                GROUP BY xxhash64(location_key, equipment_key), location_key, equipment_key HAVING bool_or(no_history)
            ), current_rates AS (
                SELECT equipment_key, min(newest).rate1 AS rate1, collect_set({salt_sql("location_key")}) AS salts
                FROM own_rates GROUP BY equipment_key
            ), salted AS (
                SELECT equipment_key AS rated_key, explode(salts) AS salt, rate1, equip_class
                FROM current_rates LEFT JOIN {views["equipment"]} ON equipment_key = {normalize("equipment_id")}
            )
            SELECT {", ".join(CONNECTION_INFO)}
            FROM active LEFT JOIN salted ON equipment_key = rated_key AND {salt_sql("location_key")} = salt""",
        "darkness_monthly": f"""
            SELECT month_num, CAST(sum(darkness_hours) AS decimal(8, 4)) AS monthly_darkness_hours
            FROM {views["darkness_daily"]} GROUP BY month_num""",
        "rental_monthly_kwh": f"""
            SELECT {", ".join(RENTAL_MONTHLY_KWH[:-1])}, int(round({nameplate_kwh} * fixed_mult)) AS est_kwh
            FROM (
                SELECT info.*, wattage, {months}
                FROM {views["connection_info"]} AS info
                LEFT JOIN {views["rate_wattage"]} ON {normalize("rate1")} = {normalize("bill_rate")}
            )""",
        "street_monthly_kwh": f"""
            SELECT {", ".join(STREET_MONTHLY_KWH[:-1])}, CASE
                WHEN kwh_hr > 0 AND kwh_hr <= double('{rules.max_draw_kw}') THEN int(round({measured_kwh}))
                WHEN wattage > 0 THEN int(round({nameplate_kwh}))
            END AS est_kwh
            FROM (
                SELECT *, {months} FROM {views["street_lights"]} WHERE {isin("subtype_cd", *rules.street_subtypes)}
            )""",
    }


def publish_staging(warehouse: Warehouse, name: str) -> None:
    raw_table = warehouse.table(RAW, name)
    warehouse.publish_view(
        STAGING, name, f"SELECT {', '.join(SELECT_LISTS[name])} FROM {raw_table.name}"
    )


def publish_layers(warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> LightingModel:
    """Register the ten `VIEWS` in the catalog and return the equivalent model.

    The views are not materialized. Table names are resolved at query time, so they always reflect the latest load.
    """
    for name in SELECT_LISTS:
        publish_staging(warehouse, name)
    sql_names = {name: warehouse.sql_name(layer, name) for layer, name in VIEWS}
    for name, query in _intermediate_queries(sql_names, rules).items():
        warehouse.publish_view(INTERMEDIATE, name, query)
    return LightingModel.from_warehouse(warehouse, rules)

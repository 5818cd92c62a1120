"""What the change jobs must return, stated plainly in DuckDB SQL. The tests compare the two."""

from pyspark.sql.types import StructField

from duskwatt.operators.sql import (
    IDENTIFIED_LIGHTS,
    IS_STREET_LIGHT,
    PAIR_KEYS,
    key,
    street_estimates_sql,
)
from duskwatt.plans.sql import RENTAL_MART
from duskwatt.schemas import BILLING_CONNECTIONS, INVENTORY, INVENTORY_WIDTHS

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*),'
_TYPE_PATTERNS = {
    "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    "date": r"\d{4}-\d\d-\d\d",
}


def _is_valid_sql(place: int, field: StructField) -> str:
    text = f"fields[{place}]"
    kind = field.dataType.simpleString()
    if kind == "string":
        return f"coalesce(length({text}) <= {INVENTORY_WIDTHS[field.name]}, true)"
    value = f"try_cast({text} AS {kind})"
    spelling = _TYPE_PATTERNS.get(kind, r"[+-]?\d+")
    is_real = {"double": f"isfinite({value})", "date": f"year({value}) > 0"}.get(
        kind, f"{value} IS NOT NULL"
    )
    return f"({text} IS NULL OR coalesce(regexp_full_match({text}, '{spelling}') AND {is_real}, false))"


_TYPED_FIELDS = ", ".join(
    f"try_cast(fields[{place}] AS {field.dataType.simpleString()}) AS {field.name}"
    for place, field in enumerate(INVENTORY, 1)
)

CHECKED_LINES = f"""
SELECT file_name, line_id, {_TYPED_FIELDS},
       regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN}){{20}}')
       AND {" AND ".join(_is_valid_sql(place, field) for place, field in enumerate(INVENTORY, 1))} AS accepted
FROM (
    SELECT *, [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}', 1)] AS fields
    FROM light_export_lines WHERE line_no <> 1
)
"""

INGEST_LIGHT_EXPORT = (
    f"SELECT * EXCLUDE (file_name, accepted) FROM ({CHECKED_LINES}) WHERE accepted"
)


def _differs_sql(column: str, empty_is_null: bool = False) -> str:
    if empty_is_null and column in INVENTORY_WIDTHS:
        return f"coalesce(old.{column}, '') <> coalesce(new.{column}, '')"
    return f"old.{column} IS DISTINCT FROM new.{column}"


UPSERT_LIGHT_INVENTORY = f"""
WITH old AS ({IDENTIFIED_LIGHTS}),
new AS (
    SELECT * EXCLUDE (line_id) FROM ({INGEST_LIGHT_EXPORT}) WHERE object_id_1 IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY object_id_1)
)
SELECT new.*, CASE WHEN old.object_id_1 IS NULL THEN 'inserted'
                   WHEN {" OR ".join(_differs_sql(column, True) for column in INVENTORY.names)} THEN 'updated'
                   ELSE 'unchanged' END AS outcome
FROM new LEFT JOIN old ON old.object_id_1 = new.object_id_1
UNION ALL SELECT *, 'kept' FROM old ANTI JOIN new USING (object_id_1)
"""

_CHANGED_COLUMNS = ", ".join(
    f"if({_differs_sql(column)}, '{column}', NULL)" for column in INVENTORY.names[1:]
)

INVENTORY_EXPORT_DIFF = f"""
SELECT DISTINCT object_id_1, change_kind, if(change_kind = 'changed', columns, NULL) AS changed_columns
FROM (
    SELECT coalesce(old.object_id_1, new.object_id_1) AS object_id_1, concat_ws(',', {_CHANGED_COLUMNS}) AS columns,
           CASE WHEN count(*) OVER (PARTITION BY coalesce(old.object_id_1, new.object_id_1)) > 1 THEN 'ambiguous'
                WHEN old.object_id_1 IS NULL THEN 'added' WHEN new.object_id_1 IS NULL THEN 'removed'
                WHEN columns <> '' THEN 'changed' END AS change_kind
    FROM (SELECT DISTINCT * FROM street_lights_prior WHERE object_id_1 IS NOT NULL) old
    FULL JOIN (SELECT DISTINCT * FROM street_lights WHERE object_id_1 IS NOT NULL) new
        ON old.object_id_1 = new.object_id_1
) WHERE change_kind IS NOT NULL
"""


def _single_account_poles_sql(table: str) -> str:
    return f"""
    SELECT {key("pole")} AS pole_key, min(concat(tag_number)) AS tag, min(concat(object_id_1)) AS id
    FROM {table} WHERE {IS_STREET_LIGHT} AND pole_key <> ''
    GROUP BY 1 HAVING count(DISTINCT concat(tag_number, '-', object_id_1)) = 1
    """


ACCOUNT_NUMBER_DRIFT = f"""
SELECT pole_key, old.tag || '-' || old.id AS prior_account, new.tag || '-' || new.id AS current_account,
       if(old.tag = new.tag, 'renumbered', if(old.id = new.id, 'retagged', 'both')) AS cause
FROM ({_single_account_poles_sql("street_lights_prior")}) old JOIN ({_single_account_poles_sql("street_lights")}) new USING (pole_key)
WHERE prior_account <> current_account
"""


def _kwh_per_light_sql(table: str) -> str:
    return f"""
    SELECT nullif({key("circuit")}, '') AS circuit_key, object_id_1, sum(coalesce(est_kwh, 0)) AS kwh
    FROM ({street_estimates_sql(table)}) WHERE month_num = 3 GROUP BY ALL
    """


FEEDER_KWH_BRIDGE = f"""
SELECT coalesce(old.circuit_key, new.circuit_key) AS circuit_key, coalesce(sum(old.kwh), 0)::BIGINT AS prior_kwh,
       coalesce(sum(new.kwh) FILTER (old.kwh IS NULL), 0)::BIGINT AS gained_kwh,
       coalesce(sum(old.kwh) FILTER (new.kwh IS NULL), 0)::BIGINT AS lost_kwh,
       coalesce(sum(new.kwh - old.kwh), 0)::BIGINT AS rerated_kwh, coalesce(sum(new.kwh), 0)::BIGINT AS current_kwh
FROM ({_kwh_per_light_sql("street_lights_prior")}) old FULL JOIN ({_kwh_per_light_sql("street_lights")}) new
    ON old.circuit_key IS NOT DISTINCT FROM new.circuit_key AND old.object_id_1 IS NOT DISTINCT FROM new.object_id_1
GROUP BY 1
"""

KEYED_CHANGES = f"""
SELECT DISTINCT *, {PAIR_KEYS} FROM connection_changes WHERE location_id IS NOT NULL AND equipment_id IS NOT NULL
"""

LATEST_CHANGES = f"""
SELECT * FROM ({KEYED_CHANGES})
QUALIFY row_number() OVER (PARTITION BY location_key, equipment_key ORDER BY changed_at DESC, change_id DESC) = 1
"""

MERGE_CONNECTION_CHANGES = f"""
SELECT * FROM billing_connections start ANTI JOIN ({KEYED_CHANGES})
    ON location_key = {key("start.location_id")} AND equipment_key = {key("start.equipment_id")}
UNION ALL SELECT {", ".join(BILLING_CONNECTIONS.names)} FROM ({LATEST_CHANGES}) WHERE change_type <> 'delete'
"""

CONNECTION_VERSIONS = f"""
SELECT change_id, location_key, equipment_key, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY location_key, equipment_key ORDER BY changed_at, change_id) AS valid_to,
       connection_status, consumption
FROM ({KEYED_CHANGES}) QUALIFY change_type <> 'delete' AND valid_from IS DISTINCT FROM valid_to
"""

INCREMENTAL_RENTAL_MART = RENTAL_MART.replace(
    "FROM billing_connections", f"FROM ({MERGE_CONNECTION_CHANGES})"
)


def _april_mart_sql(applied: str) -> str:
    mart = INCREMENTAL_RENTAL_MART.replace("month_num = 3", "month_num = 4")
    return mart.replace(
        "FROM connection_changes",
        f"FROM (SELECT * FROM connection_changes WHERE {applied})",
    )


LATE_CHANGE_CORRECTIONS = f"""
WITH delivered AS ({_april_mart_sql("posted_at <= TIMESTAMP '2025-04-01 06:00'")}),
     corrected AS ({_april_mart_sql("least(posted_at, changed_at) <= TIMESTAMP '2025-04-01 06:00'")})
SELECT 'withdraw' AS action, *, count(*) AS copies FROM (FROM delivered EXCEPT ALL FROM corrected) GROUP BY ALL
UNION ALL SELECT 'add', *, count(*) FROM (FROM corrected EXCEPT ALL FROM delivered) GROUP BY ALL
"""

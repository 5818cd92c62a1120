"""What the audits must return, stated plainly in DuckDB SQL. The tests compare the two."""

from duskwatt.operators.sql import (
    CONNECTION_INFO,
    FILTER_ACTIVE,
    IS_MEASURED,
    LATEST_RATE,
    MATCHES_RATE,
    LATEST_FIRST_ORDER,
    PAIR_KEYS,
    SCOPE_RATE_HISTORY,
    STREET_ESTIMATES,
    key,
    lighting_rows_sql,
    recorded_date_sql,
    street_estimates_sql,
)
from duskwatt.schemas import INVENTORY, INVENTORY_WIDTHS

_EXPORTS = {"current": "street_lights", "prior": "street_lights_prior"}

CHECK_MISSING_IDS = """
SELECT table_name, column_name, location_id, equipment_id, connect_seq,
       coalesce(lower(equipment_id) LIKE 'zz%', false) AS blocks_load
FROM (
    SELECT 'billing_connections' AS table_name, * FROM billing_connections
    UNION ALL BY NAME SELECT 'billing_equipment' AS table_name, * FROM billing_equipment
    UNION ALL BY NAME SELECT 'rate_history' AS table_name, * FROM rate_history
), (VALUES ('location_id'), ('equipment_id'), ('connect_seq')) required(column_name)
WHERE CASE column_name
    WHEN 'location_id' THEN location_id IS NULL AND table_name <> 'billing_equipment'
    WHEN 'equipment_id' THEN equipment_id IS NULL
    ELSE connect_seq IS NULL AND table_name = 'rate_history' END
"""

CHECK_DUPLICATE_EQUIPMENT = f"""
SELECT {key("equipment_id[:32]")} AS equipment_key, count(*) AS row_count,
       count(DISTINCT {key("equipment_class")}) AS class_count, equipment_key LIKE 'zz%' AS blocks_load
FROM billing_equipment WHERE equipment_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

CHECK_DUPLICATE_CONNECTIONS = f"""
SELECT {key("location_id[:32]")} AS location_key, {key("equipment_id[:32]")} AS equipment_key,
       count(*) AS row_count, count(*) FILTER ({key("connection_status[:32]")} = 'active') AS active_rows,
       coalesce(active_rows > 1 AND equipment_key LIKE 'zz%', false) AS blocks_mart
FROM billing_connections GROUP BY 1, 2 HAVING count(*) > 1
"""

CHECK_STREET_GRAIN = " UNION ALL ".join(f"""
    SELECT '{name}' AS export_name, object_id_1, month_num, count(*) AS row_count
    FROM ({street_estimates_sql(table)}) GROUP BY ALL HAVING count(*) > 1
    """ for name, table in _EXPORTS.items())

RENTAL_ESTIMATE_GAPS = f"""
SELECT location_id, equipment_id, rate1,
       CASE WHEN {key("equipment_id")} NOT IN (SELECT equipment_key FROM ({SCOPE_RATE_HISTORY})) THEN 'no_history'
            WHEN rate1 IS NULL THEN 'no_rate' WHEN bill_rate IS NULL THEN 'unknown_rate'
            WHEN wattage IS NULL THEN 'no_wattage' ELSE 'no_count' END AS reason
FROM ({CONNECTION_INFO}) LEFT JOIN rate_wattage ON {MATCHES_RATE}
WHERE (wattage IS NULL OR fixed_mult IS NULL) AND 3 IN (SELECT month_num FROM darkness_daily)
"""

STREET_ESTIMATE_BASIS = f"""
SELECT {key("substation")} AS substation_key,
       CASE WHEN {IS_MEASURED} THEN 'valid' WHEN coalesce(kwh_hr, 0) = 0 THEN 'unmeasured'
            WHEN kwh_hr > 1 AND NOT isnan(kwh_hr) THEN 'miskeyed' ELSE 'invalid' END AS draw_state,
       if({IS_MEASURED}, 'measured', if(wattage > 0, 'nameplate', 'none')) AS basis,
       count(*) AS lights, coalesce(sum(est_kwh), 0)::BIGINT AS total_kwh
FROM ({STREET_ESTIMATES}) WHERE month_num = 3 GROUP BY ALL
"""

AMBIGUOUS_CURRENT_RATES = f"""
WITH newest AS (
    SELECT equipment_key, connect_seq, {key("rate1")} AS code FROM ({SCOPE_RATE_HISTORY})
    QUALIFY connect_seq = max(connect_seq) OVER (PARTITION BY equipment_key)
)
SELECT * FROM (
    SELECT equipment_key, connect_seq, count(*) AS tied_rows, count(DISTINCT [code]) AS rate_count
    FROM newest GROUP BY ALL HAVING rate_count > 1
) LEFT JOIN (
    SELECT equipment_key, min(wattage) AS min_wattage, max(wattage) AS max_wattage
    FROM newest JOIN rate_wattage ON code = {key("bill_rate[:16]")} GROUP BY ALL
) USING (equipment_key)
"""

BORROWED_RATES = f"""
SELECT location_key, equipment_key, own_rate, applied_rate, source_location
FROM (SELECT DISTINCT location_key, equipment_key FROM ({FILTER_ACTIVE}) WHERE location_key IS NOT NULL)
JOIN (
    SELECT equipment_key, {key("rate1")} AS applied_rate, location_key AS source_location FROM ({LATEST_RATE})
) USING (equipment_key)
LEFT JOIN (
    SELECT location_key, equipment_key, {key("rate1")} AS own_rate FROM ({SCOPE_RATE_HISTORY})
    QUALIFY row_number() OVER (PARTITION BY location_key, equipment_key ORDER BY {LATEST_FIRST_ORDER}) = 1
) USING (location_key, equipment_key)
WHERE own_rate IS DISTINCT FROM applied_rate
"""

_LOCATED_CONNECTIONS = f"SELECT {PAIR_KEYS}, * FROM {lighting_rows_sql('billing_connections')} WHERE location_id IS NOT NULL"


def _orphan_keys_sql(problem: str, having: str, lacking: str, keys: str) -> str:
    return f"""
    SELECT '{problem}' AS problem, {keys}, count(*) AS source_rows
    FROM {having} ANTI JOIN {lacking} USING ({keys}) GROUP BY ALL
    """


BILLING_ORPHANS = f"""
WITH connections AS ({_LOCATED_CONNECTIONS}),
history AS (
    SELECT {PAIR_KEYS}, {key("rate_code")} AS rate_key FROM {lighting_rows_sql("rate_history")} WHERE location_id IS NOT NULL
),
used_rates AS (SELECT rate_key FROM history WHERE rate_key IS NOT NULL),
equipment AS (SELECT {key("equipment_id")} AS equipment_key FROM {lighting_rows_sql("billing_equipment")}),
rates AS (SELECT {key("bill_rate")} AS rate_key FROM rate_wattage WHERE bill_rate IS NOT NULL)
SELECT problem, location_key, equipment_key, rate_key, source_rows FROM (
    {_orphan_keys_sql("connection_without_history", "connections", "history", "location_key, equipment_key")}
    UNION ALL BY NAME {_orphan_keys_sql("history_without_connection", "history", "connections", "location_key, equipment_key")}
    UNION ALL BY NAME {_orphan_keys_sql("connection_without_equipment", "connections", "equipment", "equipment_key")}
    UNION ALL BY NAME {_orphan_keys_sql("equipment_without_connection", "equipment", "connections", "equipment_key")}
    UNION ALL BY NAME {_orphan_keys_sql("unknown_rate", "used_rates", "rates", "rate_key")}
    UNION ALL BY NAME {_orphan_keys_sql("unused_rate", "rates", "used_rates", "rate_key")}
)
"""

_DAYS = f"{recorded_date_sql('connection_date')} AS start_day, {recorded_date_sql('disconnection_date')} AS end_day"

STATUS_DATE_CONFLICTS = f"""
SELECT * FROM (
    SELECT location_id, equipment_id, connection_status, connection_date::DATE AS connection_date,
           disconnection_date::DATE AS disconnection_date,
           unnest([if(status = 'active' AND end_day <= DATE '2025-03-01', 'active_but_ended', NULL),
                   if(status = 'active' AND start_day > DATE '2025-03-01', 'active_but_future', NULL),
                   if(status = 'disconnected' AND end_day IS NULL, 'disconnected_without_date', NULL),
                   if(end_day < start_day, 'ends_before_start', NULL)]) AS conflict
    FROM (SELECT *, {key("connection_status")} AS status, {_DAYS} FROM {lighting_rows_sql("billing_connections")})
) WHERE conflict IS NOT NULL
"""

OVERLAPPING_CONNECTIONS = f"""
WITH stays AS (
    SELECT DISTINCT location_key, equipment_key, {_DAYS}, coalesce(end_day, 'infinity') AS until
    FROM ({_LOCATED_CONNECTIONS}) WHERE start_day < until
)
SELECT a.location_key, a.equipment_key, a.start_day, a.end_day, count(*) - 1 AS overlap_count
FROM stays a JOIN stays b ON a.equipment_key = b.equipment_key AND a.start_day < b.until AND b.start_day < a.until
GROUP BY ALL HAVING count(*) > 1
"""


def _column_profile_sql(name: str, table: str, column: str) -> str:
    text = column if column in INVENTORY_WIDTHS else "NULL::VARCHAR"
    return f"""
    SELECT '{name}' AS export_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(*) FILTER (trim({text}, ' ') = '') AS blank_count,
           count(DISTINCT {column}) AS distinct_count, max(length({text}))::INTEGER AS max_length
    FROM {table}
    """


INVENTORY_COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(name, table, column)
    for name, table in _EXPORTS.items()
    for column in INVENTORY.names
)

RENTAL_INVENTORY_RECONCILIATION = f"""
SELECT if(watts > 0, watts, NULL) AS lamp_watts, coalesce(sum(billed), 0)::BIGINT AS billed_lights,
       sum(mapped)::BIGINT AS mapped_lights, billed_lights - mapped_lights AS difference
FROM (
    SELECT nominal_wattage AS watts, fixed_mult AS billed, 0 AS mapped
    FROM ({CONNECTION_INFO}) LEFT JOIN rate_wattage ON {MATCHES_RATE}
    UNION ALL SELECT wattage, 0, 1 FROM street_lights WHERE {key("subtype_cd")} = 'rental light'
) GROUP BY 1
"""

WATTAGE_OUTLIERS = f"""
SELECT *, quantile_disc(wattage, 0.5) OVER alike AS typical_wattage, count(*) OVER alike AS peers
FROM (
    SELECT object_id_1, {key("manufacturer")} AS manufacturer_key, {key("model")} AS model_key, wattage
    FROM street_lights WHERE wattage > 0 AND manufacturer_key <> '' AND model_key <> ''
)
WINDOW alike AS (PARTITION BY manufacturer_key, model_key)
QUALIFY wattage / typical_wattage NOT BETWEEN 0.5 AND 2
"""

SHARED_EQUIPMENT_GROUPS = f"""
WITH RECURSIVE pairs AS (SELECT DISTINCT location_key, equipment_key FROM ({_LOCATED_CONNECTIONS})),
labels(location_key, group_key) USING KEY (location_key) AS (
    SELECT DISTINCT location_key, location_key FROM pairs
    UNION ALL
    SELECT pairs.location_key, min(offer.group_key)
    FROM (
        SELECT equipment_key, min(group_key) AS group_key FROM labels JOIN pairs USING (location_key) GROUP BY ALL
    ) offer
    JOIN pairs USING (equipment_key) JOIN recurring.labels held USING (location_key)
    WHERE offer.group_key < held.group_key GROUP BY ALL
)
SELECT location_key, group_key, group_locations, group_equipment FROM labels JOIN (
    SELECT group_key, count(DISTINCT location_key) AS group_locations,
           count(DISTINCT equipment_key) AS group_equipment
    FROM labels JOIN pairs USING (location_key) GROUP BY ALL
) USING (group_key)
"""

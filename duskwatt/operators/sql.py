"""What the estimate and its steps must return, stated plainly in DuckDB SQL. The tests compare the two."""


def key(text: str) -> str:
    return f"lower(rtrim({text}, ' '))"


def lighting_rows_sql(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE lower(equipment_id) LIKE 'zz%')"


def recorded_date_sql(moment: str) -> str:
    return f"nullif({moment}::DATE, DATE '1900-01-01')"


PAIR_KEYS = (
    f"{key('location_id')} AS location_key, {key('equipment_id')} AS equipment_key"
)
IS_STREET_LIGHT = f"{key('subtype_cd')} IN ('streetlight', 'decorative streetlight')"
IS_MEASURED = "(kwh_hr > 0 AND kwh_hr <= 1)"

IDENTIFIED_LIGHTS = """
SELECT * FROM street_lights WHERE object_id_1 IS NOT NULL QUALIFY count(*) OVER (PARTITION BY object_id_1) = 1
"""

FILTER_PREFIX = f"SELECT * FROM {lighting_rows_sql('billing_connections')}"

CONFORM_CONNECTIONS = """
SELECT location_id[:32] AS location_id, equipment_id[:32] AS equipment_id,
       connection_date::DATE AS connection_date, disconnection_date::DATE AS disconnection_date,
       connection_status[:32] AS connection_status, trunc(consumption)::INTEGER AS fixed_mult
FROM billing_connections
"""

CONFORM_EQUIPMENT = """
SELECT equipment_id[:32] AS equipment_id, equipment_class[:64] AS equip_class FROM billing_equipment
"""

CONFORM_RATE_HISTORY = """
SELECT location_id[:32] AS location_id, equipment_id[:32] AS equipment_id, connect_seq, rate_code[:16] AS rate1
FROM rate_history
"""

RAW_CONNECTIONS = f"{CONFORM_CONNECTIONS} WHERE lower(equipment_id) LIKE 'zz%'"
RAW_EQUIPMENT = f"{CONFORM_EQUIPMENT} WHERE lower(equipment_id) LIKE 'zz%'"
RAW_RATE_HISTORY = f"{CONFORM_RATE_HISTORY} WHERE lower(equipment_id) LIKE 'zz%'"

FILTER_ACTIVE = f"SELECT *, {PAIR_KEYS} FROM ({RAW_CONNECTIONS}) WHERE {key('connection_status')} = 'active'"

SCOPE_RATE_HISTORY = f"""
SELECT * FROM (SELECT *, {PAIR_KEYS} FROM ({RAW_RATE_HISTORY}))
SEMI JOIN ({FILTER_ACTIVE}) USING (location_key, equipment_key)
"""

LATEST_FIRST_ORDER = "connect_seq DESC NULLS LAST, location_key, rate1 NULLS LAST"

RANK_RATE_HISTORY = f"""
SELECT location_key, equipment_key, connect_seq, rate1,
       row_number() OVER (PARTITION BY equipment_key ORDER BY {LATEST_FIRST_ORDER}) AS recency
FROM ({SCOPE_RATE_HISTORY})
"""

LATEST_RATE = f"SELECT equipment_key, location_key, rate1, connect_seq FROM ({RANK_RATE_HISTORY}) WHERE recency = 1"

_CLASSES = (
    f"SELECT {key('equipment_id')} AS equipment_key, equip_class FROM ({RAW_EQUIPMENT})"
)

JOIN_CURRENT_RATE = f"SELECT a.*, rate1 FROM ({FILTER_ACTIVE}) a LEFT JOIN ({LATEST_RATE}) USING (equipment_key)"

JOIN_EQUIPMENT_CLASS = (
    f"SELECT * FROM ({FILTER_ACTIVE}) LEFT JOIN ({_CLASSES}) USING (equipment_key)"
)

CONNECTION_INFO = f"""
SELECT * EXCLUDE (connection_status, location_key, equipment_key)
FROM ({JOIN_CURRENT_RATE}) LEFT JOIN ({_CLASSES}) USING (equipment_key)
"""

MATCHES_RATE = f"{key('bill_rate[:16]')} = {key('rate1')}"

LOOKUP_WATTAGE = f"SELECT i.*, wattage FROM ({CONNECTION_INFO}) i LEFT JOIN rate_wattage ON {MATCHES_RATE}"

DARKNESS_MONTHLY = """
SELECT month_num, sum(darkness_hours)::DECIMAL(8, 4) AS monthly_darkness_hours FROM darkness_daily GROUP BY ALL
"""

MONTHS = f"({DARKNESS_MONTHLY}) months(month_num, hours)"
RENTAL_EXACT_KWH = "hours::DECIMAL(38, 4) * wattage * fixed_mult * 0.001"
NAMEPLATE_KWH = "hours::DECIMAL(38, 4) * wattage * 0.001"
STREET_EXACT_KWH = (
    f"if({IS_MEASURED}, kwh_hr * hours::DOUBLE, if(wattage > 0, {NAMEPLATE_KWH}, NULL))"
)
STREET_KWH = f"if({IS_MEASURED}, round(kwh_hr * hours::DOUBLE), if(wattage > 0, round({NAMEPLATE_KWH}), NULL))::INTEGER"

RENTAL_MONTHLY_KWH = f"""
SELECT r.*, month_num, round({RENTAL_EXACT_KWH})::INTEGER AS est_kwh FROM ({LOOKUP_WATTAGE}) r, {MONTHS}
"""


def staged_lights_sql(table: str) -> str:
    return f"""
    SELECT *, nullif(regexp_extract(rtrim(circuit, ' '), '(?s)^(..)(.*)$', 1), '') AS substation,
              nullif(regexp_extract(rtrim(circuit, ' '), '(?s)^(..)(.*)$', 2), '') AS feeder
    FROM {table}
    """


def street_estimates_sql(table: str) -> str:
    """All columns of an export's street lights, with `month_num`, `hours` and `est_kwh`."""
    return f"SELECT *, {STREET_KWH} AS est_kwh FROM ({staged_lights_sql(table)}), {MONTHS} WHERE {IS_STREET_LIGHT}"


STAGE_STREET_LIGHTS = staged_lights_sql("street_lights")
STREET_ESTIMATES = street_estimates_sql("street_lights")

FILTER_SUBTYPE = f"SELECT * FROM ({STAGE_STREET_LIGHTS}) WHERE {IS_STREET_LIGHT}"

SPLIT_CIRCUIT = f"SELECT circuit, count(*) AS lights, substation, feeder FROM ({STAGE_STREET_LIGHTS}) GROUP BY ALL"

EXPAND_MONTHS = f"""
SELECT object_id_1, kwh_hr, wattage, month_num, (hours * 10000)::BIGINT AS ticks FROM ({STREET_ESTIMATES})
"""

STREET_MONTHLY_KWH = f"""
SELECT object_id_1, tag_number, subtype_cd, light_type, date_installed, substation, feeder, wattage, month_num,
       est_kwh
FROM ({STREET_ESTIMATES})
"""

FILTER_REPORT_MONTH = f"SELECT * FROM ({STREET_MONTHLY_KWH}) WHERE month_num = 3"

CHECK_NOT_NULL = f"{FILTER_REPORT_MONTH} AND est_kwh IS NULL"

CHECK_UNIQUE = f"""
SELECT {key("tag_number")} AS tag_number, count(*) AS row_count
FROM street_lights WHERE tag_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

CHECK_UNIQUE_COMBINATION = f"""
SELECT {key("location_id")} AS location_id, {key("equipment_id")} AS equipment_id, connect_seq,
       count(*) AS row_count
FROM ({RAW_RATE_HISTORY}) GROUP BY 1, 2, 3 HAVING count(*) > 1
"""


def load_counts_sql(connections: str, equipment: str, history: str) -> str:
    """For three extracts, in load order: the rows fetched, and those that break a constraint."""
    return f"""
    SELECT 1 AS step, 'connections' AS table_name, count(*) AS fetched_rows,
           count(*) FILTER (location_id IS NULL OR equipment_id IS NULL) AS violating_rows
    FROM ({connections})
    UNION ALL
    SELECT 2, 'equipment', count(*), count(*) FILTER (equipment_id IS NULL OR namesakes > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY {key("equipment_id")}) AS namesakes FROM ({equipment}))
    UNION ALL
    SELECT 3, 'rate_history', count(*),
           count(*) FILTER (location_id IS NULL OR equipment_id IS NULL OR connect_seq IS NULL)
    FROM ({history})
    """


UNFILTERED_LOAD_COUNTS = load_counts_sql(
    CONFORM_CONNECTIONS, CONFORM_EQUIPMENT, CONFORM_RATE_HISTORY
)

ENFORCE_CONSTRAINTS = (
    f"SELECT table_name, violating_rows FROM ({UNFILTERED_LOAD_COUNTS})"
)

"""What the column-rule queries must return, stated plainly in DuckDB SQL. The tests compare the two."""

from duskwatt.operators.sql import (
    FILTER_SUBTYPE,
    IS_MEASURED,
    LOOKUP_WATTAGE,
    MONTHS,
    RENTAL_EXACT_KWH,
    STREET_ESTIMATES,
    STREET_EXACT_KWH,
    lighting_rows_sql,
)

LEFT_CHARS = "SELECT equipment_id[:2] AS prefix, count(*) AS connections FROM billing_connections GROUP BY ALL"

TRIMMED_LENGTH = """
SELECT length(rtrim(circuit, ' '))::INTEGER AS circuit_length, count(*) AS lights FROM street_lights GROUP BY ALL
"""

ACCOUNT_NUMBER = f"""
SELECT object_id_1, tag_number, pole, concat(tag_number, '-', object_id_1) AS account FROM ({FILTER_SUBTYPE})
"""

BOUNDED_STRING = f"""
SELECT *, equipment_class[:64] AS loaded_class, equipment_class[:50] AS delivered_class
FROM {lighting_rows_sql("billing_equipment")}
"""

CAST_DATE = f"""
SELECT location_id, equipment_id, connection_date, connection_date::DATE AS connection_day
FROM {lighting_rows_sql("billing_connections")}
"""

ISO_DATE = f"""
SELECT object_id_1, date_installed, strftime(date_installed, '%Y-%m-%d') AS connect_date FROM ({FILTER_SUBTYPE})
"""

CAST_NUMERIC = f"""
SELECT location_id, equipment_id, consumption, trunc(consumption)::INTEGER AS fixed_mult
FROM {lighting_rows_sql("billing_connections")}
"""

ENERGY_KWH = f"""
SELECT location_id, equipment_id, wattage, fixed_mult, ({RENTAL_EXACT_KWH})::DECIMAL(27, 7) AS exact_kwh
FROM ({LOOKUP_WATTAGE}), {MONTHS} WHERE month_num = 3
"""

GUARDED_FALLBACK = f"""
SELECT object_id_1, kwh_hr, wattage, if({IS_MEASURED}, 'measured', if(wattage > 0, 'nameplate', NULL)) AS basis,
       {STREET_EXACT_KWH} AS exact_kwh
FROM ({STREET_ESTIMATES}) WHERE month_num = 3
"""

ROUND_KWH = f"""
SELECT object_id_1, {STREET_EXACT_KWH} AS exact_kwh, est_kwh::BIGINT AS est_kwh
FROM ({STREET_ESTIMATES}) WHERE month_num = 3
"""

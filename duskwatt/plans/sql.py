"""What the monthly run and its parts must store, stated plainly in DuckDB SQL. The tests compare the two."""

from duskwatt.operators.sql import (
    CONNECTION_INFO,
    DARKNESS_MONTHLY,
    RAW_CONNECTIONS,
    RAW_EQUIPMENT,
    RAW_RATE_HISTORY,
    RENTAL_MONTHLY_KWH,
    STREET_ESTIMATES,
    UNFILTERED_LOAD_COUNTS,
    key,
    load_counts_sql,
    street_estimates_sql,
)

_PRIOR_ESTIMATES = street_estimates_sql("street_lights_prior")

SYNC_BILLING_TABLES = f"""
SELECT table_name, if(skipped, 'skipped', if(bad, 'rejected', 'loaded')) AS status,
       if(skipped, NULL, fetched_rows) AS fetched_rows, if(skipped, NULL, violating_rows) AS violating_rows,
       if(skipped OR bad, 0, fetched_rows) AS stored_rows
FROM (
    SELECT *, violating_rows > 0 OR fetched_rows = 0 AS bad,
           coalesce(step > min(step) FILTER (violating_rows > 0 OR fetched_rows = 0) OVER (), false) AS skipped
    FROM ({load_counts_sql(RAW_CONNECTIONS, RAW_EQUIPMENT, RAW_RATE_HISTORY)})
)
"""

SYNC_REJECTED_LOAD = f"""
SELECT table_name, if(r.violating_rows > 0 OR r.fetched_rows = 0, 'rejected', 'loaded') AS status,
       r.fetched_rows, r.violating_rows,
       if(r.violating_rows > 0 OR r.fetched_rows = 0, stored_rows, r.fetched_rows) AS stored_rows
FROM ({UNFILTERED_LOAD_COUNTS}) r JOIN ({SYNC_BILLING_TABLES}) USING (table_name)
"""

SYNC_CONNECTIONS = f"SELECT * FROM ({RAW_CONNECTIONS}) QUALIFY bool_and(location_id IS NOT NULL) OVER ()"

SYNC_EQUIPMENT = f"""
SELECT * FROM ({RAW_EQUIPMENT}) QUALIFY count(DISTINCT {key("equipment_id")}) OVER () = count(*) OVER ()
"""

SYNC_RATE_HISTORY = f"""
SELECT * FROM ({RAW_RATE_HISTORY}) QUALIFY bool_and(location_id IS NOT NULL AND connect_seq IS NOT NULL) OVER ()
"""

ADD_RAW_COLUMN = f"""
SELECT phase, raw_columns, 6 AS staged_columns, staged_rows, if(phase = 'resynced', dated, 0) AS filled_rows
FROM (VALUES ('loaded', 6), ('altered', 7), ('resynced', 7)) phases(phase, raw_columns),
     (SELECT count(*) AS staged_rows, count(connection_date) AS dated FROM ({RAW_CONNECTIONS}))
"""

RENTAL_MART = f"""
SELECT left(COLUMNS(*)::VARCHAR, 50) AS '\\0'
FROM (
    SELECT location_id, connection_date, disconnection_date, equipment_id, rate1, equip_class, wattage, est_kwh
    FROM ({RENTAL_MONTHLY_KWH}) WHERE month_num = 3
) fields(LocationID, ConnectionDate, DisConnectionDate, EquipmentID, Rate1, EquipClass, Wattage, KWH)
"""

STREET_MART = f"""
SELECT left(COLUMNS(*)::VARCHAR, 50) AS '\\0'
FROM (
    SELECT concat(tag_number, '-', object_id_1), NULL, NULL, date_installed, NULL, substation, feeder, NULL,
           est_kwh, wattage
    FROM ({STREET_ESTIMATES}) WHERE month_num = 3
) fields("Account Number", "Account Sub", "Sequence", "Connect Date", "Disconnect Date", Substation, Feeder,
         "Rate Type", kWh, Wattage)
"""

EXPORT_RENTAL_FILE = f"SELECT nullif(COLUMNS(*), '') AS '\\0' FROM ({RENTAL_MART})"
EXPORT_STREET_FILE = f"SELECT nullif(COLUMNS(*), '') AS '\\0' FROM ({STREET_MART})"


def _check_report_sql(street: str) -> str:
    def repeats(rows: str, columns: str) -> str:
        return f"(SELECT count(*) FROM (SELECT 1 FROM ({rows}) GROUP BY {columns} HAVING count(*) > 1))"

    def nulls(rows: str, column: str, condition: str = "true") -> str:
        return f"(SELECT count(*) - count({column}) FROM ({rows}) WHERE {condition})"

    rental_grain = f"{key('location_id')}, {key('equipment_id')}, month_num"
    return f"""
    SELECT *, if(failures = 0, 'pass', if(severity = 'warn', 'warn', 'fail')) AS status
    FROM (VALUES
        ('connections_location', 'error', {nulls(RAW_CONNECTIONS, "location_id")}),
        ('connections_equipment', 'error', {nulls(RAW_CONNECTIONS, "equipment_id")}),
        ('equipment_id', 'error', {nulls(RAW_EQUIPMENT, "equipment_id")}),
        ('history_equipment', 'error', {nulls(RAW_RATE_HISTORY, "equipment_id")}),
        ('equipment_unique', 'error', {repeats(RAW_EQUIPMENT, key("equipment_id"))}),
        ('rental_grain', 'error', {repeats(RENTAL_MONTHLY_KWH, rental_grain)}),
        ('street_grain', 'error', {repeats(street, "object_id_1, month_num")}),
        ('rental_kwh', 'warn', {nulls(RENTAL_MONTHLY_KWH, "est_kwh", "month_num = 3")}),
        ('street_kwh', 'warn', {nulls(street, "est_kwh", "month_num = 3")})
    ) checks(check_name, severity, failures)
    """


def _failed_checks_sql(street: str) -> str:
    return f"""
    SELECT if(check_name LIKE 'street%', 'street', 'rental') AS mart,
           count(*) FILTER (status = 'fail')::INTEGER AS failed_checks
    FROM ({_check_report_sql(street)}) GROUP BY ALL
    """


_TOTALS = """
count(*) AS row_count, count(*) - count(est_kwh) AS missing_kwh, coalesce(sum(est_kwh), 0)::BIGINT AS total_kwh
"""


def _mart_totals_sql(street: str, month: int) -> str:
    return f"""
    SELECT 'rental' AS mart, {_TOTALS} FROM ({RENTAL_MONTHLY_KWH}) WHERE month_num = {month}
    UNION ALL SELECT 'street', {_TOTALS} FROM ({street}) WHERE month_num = {month}
    """


QUALITY_REPORT = _check_report_sql(STREET_ESTIMATES)

MONTHLY_REFRESH = f"""
SELECT mart, 3 AS report_month, if(cleared, 'published', 'skipped') AS status,
       if(cleared, row_count, NULL) AS row_count, if(cleared, missing_kwh, NULL) AS missing_kwh,
       if(cleared, total_kwh, NULL) AS total_kwh
FROM (
    SELECT mart, failed_checks = 0 AND (SELECT bool_and(status = 'loaded') FROM ({SYNC_BILLING_TABLES})) AS cleared
    FROM ({_failed_checks_sql(STREET_ESTIMATES)})
) JOIN ({_mart_totals_sql(STREET_ESTIMATES, 3)}) USING (mart)
"""

REFRESH_AFTER_STOP = f"""
SELECT table_name, stored_rows AS row_count, NULL::BIGINT AS total_kwh FROM ({SYNC_BILLING_TABLES})
UNION ALL SELECT mart || '_mart', coalesce(row_count, 0), coalesce(total_kwh, 0) FROM ({MONTHLY_REFRESH})
"""

REFRESH_BLOCKED_BY_CHECK = f"""
SELECT mart, if(failed_checks = 0, 'published', 'skipped') AS status, failed_checks, held_month, row_count, total_kwh
FROM ({_failed_checks_sql(_PRIOR_ESTIMATES)})
JOIN (
    SELECT 2 AS held_month, * FROM ({_mart_totals_sql(STREET_ESTIMATES, 2)})
    UNION ALL SELECT 3, * FROM ({_mart_totals_sql(_PRIOR_ESTIMATES, 3)})
) USING (mart)
WHERE held_month = if(failed_checks = 0, 3, 2)
"""

PUBLISH_LAYER_VIEWS = f"""
SELECT * FROM (VALUES
    ('staging', 'connections', 6, (SELECT count(*) FROM ({RAW_CONNECTIONS}))),
    ('staging', 'equipment', 2, (SELECT count(*) FROM ({RAW_EQUIPMENT}))),
    ('staging', 'rate_history', 4, (SELECT count(*) FROM ({RAW_RATE_HISTORY}))),
    ('staging', 'rate_wattage', 5, (SELECT count(*) FROM rate_wattage)),
    ('staging', 'darkness_daily', 3, (SELECT count(*) FROM darkness_daily)),
    ('staging', 'street_lights', 22, (SELECT count(*) FROM street_lights)),
    ('intermediate', 'connection_info', 7, (SELECT count(*) FROM ({CONNECTION_INFO}))),
    ('intermediate', 'darkness_monthly', 2, (SELECT count(*) FROM ({DARKNESS_MONTHLY}))),
    ('intermediate', 'rental_monthly_kwh', 10, (SELECT count(*) FROM ({RENTAL_MONTHLY_KWH}))),
    ('intermediate', 'street_monthly_kwh', 10, (SELECT count(*) FROM ({STREET_ESTIMATES})))
) views(layer, view_name, column_count, row_count)
"""

BACKFILL_MONTHLY_MARTS = f"""
SELECT 'rental' AS population, month_num, {_TOTALS} FROM ({RENTAL_MONTHLY_KWH}) GROUP BY month_num
UNION ALL SELECT 'street', month_num, {_TOTALS} FROM ({_PRIOR_ESTIMATES}) WHERE month_num <> 3 GROUP BY month_num
UNION ALL SELECT 'street', month_num, {_TOTALS} FROM ({STREET_ESTIMATES}) WHERE month_num = 3 GROUP BY month_num
"""

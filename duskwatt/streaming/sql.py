"""DuckDB reference queries over the full input tables. Tests compare each stream's final output against them."""

from duskwatt.changes.sql import CHECKED_LINES, KEYED_CHANGES, LATEST_CHANGES
from duskwatt.operators.sql import IS_STREET_LIGHT, LATEST_RATE, key, lighting_rows_sql
from duskwatt.reports.sql import FEEDER_MONTHLY_LOAD

STREAM_LIGHT_EXPORT = f"""
SELECT file_name, count(*) FILTER (accepted) AS accepted_lines, count(*) FILTER (NOT accepted) AS rejected_lines,
       count(*) FILTER (accepted AND {IS_STREET_LIGHT}) AS street_light_lines
FROM ({CHECKED_LINES}) GROUP BY ALL
"""

STREAM_FEEDER_LOAD = f"""
SELECT * EXCLUDE (grain, month_num) FROM ({FEEDER_MONTHLY_LOAD}) WHERE grain = 'feeder' AND month_num = 3
"""

STREAM_CURRENT_RATES = (
    f"SELECT equipment_key, location_key, connect_seq, rate1 FROM ({LATEST_RATE})"
)

STREAM_CONNECTION_STATE = f"""
SELECT location_key, equipment_key, change_id, changed_at,
       if(change_type = 'delete', 'deleted', if({key("connection_status")} = 'active', 'active', 'inactive')) AS state,
       trunc(consumption)::INTEGER AS fixed_mult
FROM ({LATEST_CHANGES}) WHERE equipment_key LIKE 'zz%'
"""

STREAM_DAILY_CHANGES = f"""
SELECT changed_at::DATE AS change_day, change_type, count(*) AS changes,
       count(*) FILTER (posted_at > changed_at + INTERVAL 24 HOURS) AS late_changes,
       count(*) FILTER (
           date_trunc('month', posted_at - INTERVAL '6 hours 1 microsecond') + INTERVAL 6 HOURS >= changed_at
       ) AS missed_run
FROM (SELECT DISTINCT * FROM {lighting_rows_sql("connection_changes")}) GROUP BY ALL
"""

STREAM_CHANGE_BURSTS = f"""
SELECT location_key, min(changed_at) AS first_at, max(changed_at) AS last_at, count(*) AS changes,
       count(*) FILTER (change_type = 'delete') AS deletes
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY location_key ORDER BY changed_at) AS burst
    FROM (
        SELECT *, changed_at - INTERVAL 30 MINUTES
                  > lag(changed_at) OVER (PARTITION BY location_key ORDER BY changed_at) AS after_pause
        FROM ({KEYED_CHANGES}) WHERE equipment_key LIKE 'zz%'
    )
) GROUP BY location_key, burst
"""

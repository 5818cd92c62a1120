"""What the exact reports must return, stated plainly in DuckDB SQL. The tests compare the two."""

from duskwatt.operators.sql import (
    CONNECTION_INFO,
    FILTER_SUBTYPE,
    IS_MEASURED,
    LOOKUP_WATTAGE,
    MATCHES_RATE,
    MONTHS,
    PAIR_KEYS,
    RENTAL_EXACT_KWH,
    RENTAL_MONTHLY_KWH,
    STREET_ESTIMATES,
    STREET_EXACT_KWH,
    key,
    lighting_rows_sql,
    recorded_date_sql,
)

_BY_FEEDER = f"SELECT *, {key('substation')} AS substation_key, {key('feeder')} AS feeder_key FROM ({STREET_ESTIMATES})"
_LOAD_AGGREGATES = "count(*) AS lights, count(*) - count(est_kwh) AS missing_kwh, coalesce(sum(est_kwh), 0)::BIGINT AS total_kwh"

FEEDER_MONTHLY_LOAD = f"""
WITH keyed AS ({_BY_FEEDER})
SELECT 'feeder' AS grain, substation_key, feeder_key, month_num, {_LOAD_AGGREGATES} FROM keyed GROUP BY ALL
UNION ALL SELECT 'substation', substation_key, NULL, month_num, {_LOAD_AGGREGATES} FROM keyed GROUP BY ALL
UNION ALL SELECT 'system', NULL, NULL, month_num, {_LOAD_AGGREGATES} FROM keyed GROUP BY ALL
"""

TOP_LIGHTS_PER_SUBSTATION = f"""
SELECT substation_key,
       row_number() OVER (PARTITION BY substation_key ORDER BY sum(est_kwh) DESC, object_id_1)::INTEGER AS place,
       object_id_1, sum(est_kwh)::BIGINT AS annual_kwh
FROM ({_BY_FEEDER}) WHERE object_id_1 IS NOT NULL AND substation IS NOT NULL AND est_kwh IS NOT NULL
GROUP BY substation_key, object_id_1 QUALIFY place <= 10
"""

SUBSTATION_NIGHTLY_LOAD = f"""
SELECT substation_key, month_num, day_num, load_kw, load_kw * darkness_hours AS night_kwh
FROM (
    SELECT {key("substation")} AS substation_key,
           sum(if({IS_MEASURED}, kwh_hr, if(wattage > 0, wattage / 1000, 0))) AS load_kw
    FROM ({FILTER_SUBTYPE}) GROUP BY ALL
), darkness_daily
"""

_BOTH_POPULATIONS = f"""
SELECT 'rental' AS population, month_num, round({RENTAL_EXACT_KWH})::INTEGER AS est_kwh,
       ({RENTAL_EXACT_KWH})::DOUBLE AS exact_kwh
FROM ({LOOKUP_WATTAGE}), {MONTHS}
UNION ALL SELECT 'street', month_num, est_kwh, {STREET_EXACT_KWH} FROM ({STREET_ESTIMATES})
"""

UNMETERED_MONTHLY_TOTALS = f"""
SELECT *, sum(total_kwh) OVER (PARTITION BY population ORDER BY month_num)::BIGINT AS year_to_date_kwh
FROM (
    SELECT coalesce(population, 'all') AS population, month_num, count(*) AS row_count,
           count(*) - count(est_kwh) AS missing_kwh, coalesce(sum(est_kwh), 0)::BIGINT AS total_kwh,
           coalesce(sum(exact_kwh), 0) AS unrounded_kwh
    FROM ({_BOTH_POPULATIONS}) estimates GROUP BY month_num, ROLLUP (estimates.population)
)
"""

APPROX_KWH_QUANTILES = f"""
SELECT population, month_num, len(kwh) AS estimates, kwh[1] AS min_kwh,
       kwh[(len(kwh) * 50 + 99) // 100] AS p50_kwh, kwh[(len(kwh) * 90 + 99) // 100] AS p90_kwh,
       kwh[(len(kwh) * 99 + 99) // 100] AS p99_kwh, kwh[-1] AS max_kwh
FROM (
    SELECT population, month_num, list(est_kwh ORDER BY est_kwh) AS kwh
    FROM ({_BOTH_POPULATIONS}) WHERE est_kwh IS NOT NULL GROUP BY ALL
)
"""

RENTAL_YEAR_WORKBOOK = f"""
SELECT location_id, equipment_id, rate1, fixed_mult, wattage,
       {", ".join(f"kwh[{month}] AS kwh_{month:02d}" for month in range(1, 13))},
       list_sum(kwh)::BIGINT AS annual_kwh
FROM (
    SELECT *, [round({RENTAL_EXACT_KWH})::INTEGER FOR hours IN year] AS kwh
    FROM ({LOOKUP_WATTAGE}), (
        SELECT list(hours ORDER BY month_num) AS year
        FROM range(1, 13) calendar(month_num) LEFT JOIN {MONTHS} USING (month_num)
    )
)
"""

LOCATION_ANNUAL_RANKING = f"""
SELECT *, rank() OVER (ORDER BY annual_kwh DESC) AS kwh_rank,
       sum(annual_kwh) OVER (ORDER BY annual_kwh DESC) / nullif(sum(annual_kwh) OVER (), 0) AS cumulative_share
FROM (
    SELECT {key("location_id")} AS location_key, coalesce(sum(est_kwh), 0)::BIGINT AS annual_kwh
    FROM ({RENTAL_MONTHLY_KWH}) WHERE location_id IS NOT NULL GROUP BY ALL
)
"""

RATE_CLASS_SUMMARY = f"""
SELECT ['rate_class', 'rate', 'class', 'total'][grouping(rate_key, class_key) + 1] AS grain, rate_key, class_key,
       count(*) AS connections, count(DISTINCT {key("location_id")}) AS locations,
       coalesce(sum(fixed_mult), 0)::BIGINT AS lights, coalesce(sum(est_kwh), 0)::BIGINT AS total_kwh
FROM (SELECT *, {key("rate1")} AS rate_key, {key("equip_class")} AS class_key FROM ({RENTAL_MONTHLY_KWH}))
WHERE month_num = 3 GROUP BY CUBE (rate_key, class_key) HAVING count(*) > 0
"""

LED_CONVERSION_SAVINGS = f"""
WITH rates AS (SELECT *, coalesce({key("light_type")} LIKE 'led%', false) AS is_led FROM rate_wattage),
older AS (
    SELECT *, (
        SELECT min(wattage) FROM rates led
        WHERE led.is_led AND led.wattage > 0 AND led.nominal_wattage = rates.nominal_wattage
    ) AS replacement
    FROM rates WHERE NOT is_led
)
SELECT {key("rate1")} AS rate_key, coalesce(sum(fixed_mult) FILTER (month_num = 3), 0)::BIGINT AS lights,
       sum(round({RENTAL_EXACT_KWH}))::BIGINT AS current_kwh,
       sum(round({RENTAL_EXACT_KWH.replace("wattage", "replacement")}))::BIGINT AS led_kwh,
       current_kwh - led_kwh AS saved_kwh
FROM ({CONNECTION_INFO}) JOIN older ON {MATCHES_RATE}, {MONTHS}
WHERE wattage IS NOT NULL AND fixed_mult IS NOT NULL AND replacement IS NOT NULL GROUP BY 1
"""

SERVICE_PERIODS = f"""
SELECT {PAIR_KEYS}, coalesce({recorded_date_sql("connection_date")}, '-infinity') AS start_day,
       coalesce({recorded_date_sql("disconnection_date")}, 'infinity') AS end_day, trunc(consumption)::BIGINT AS lights
FROM {lighting_rows_sql("billing_connections")}
"""

PRORATED_RENTAL_KWH = f"""
WITH nights AS (SELECT *, try_cast(concat_ws('-', 2024, month_num, day_num) AS DATE) AS night FROM darkness_daily),
own_rates AS (
    SELECT * FROM (SELECT {PAIR_KEYS}, connect_seq, {key("rate_code")} AS code FROM rate_history)
    QUALIFY row_number() OVER (
        PARTITION BY location_key, equipment_key ORDER BY connect_seq DESC NULLS LAST, code NULLS LAST
    ) = 1
),
watts AS (SELECT {key("bill_rate")} AS code, max(wattage) AS wattage FROM rate_wattage GROUP BY ALL)
SELECT location_key, equipment_key, month_num, count(*) AS nights, wattage,
       round(wattage * sum(darkness_hours::DECIMAL(38, 4) * coalesce(lights, 0)) * 0.001)::BIGINT AS est_kwh
FROM ({SERVICE_PERIODS}) LEFT JOIN own_rates USING (location_key, equipment_key) LEFT JOIN watts USING (code)
JOIN nights ON start_day <= night AND night < end_day
WHERE location_key IS NOT NULL GROUP BY location_key, equipment_key, month_num, wattage
"""

CONNECTED_LIGHTS_BY_MONTH = f"""
SELECT class_key, month_start::DATE AS month_start,
       count(*) FILTER (start_day <= month_start AND month_start < end_day) AS connections,
       coalesce(sum(lights) FILTER (start_day <= month_start AND month_start < end_day), 0)::BIGINT AS lights
FROM ({SERVICE_PERIODS}) LEFT JOIN (
    SELECT {key("equipment_id")} AS equipment_key, min({key("equipment_class")}) AS class_key
    FROM billing_equipment GROUP BY ALL
) USING (equipment_key), generate_series(DATE '2015-03-01', DATE '2025-02-01', INTERVAL 1 MONTH) months(month_start)
GROUP BY 1, 2
"""

RATE_TRANSITIONS = f"""
SELECT from_rate, to_rate, count(*) AS moves, count(DISTINCT (location_key, equipment_key)) AS connections,
       count(*) / sum(count(*)) OVER (PARTITION BY from_rate) AS share
FROM (
    SELECT *, lag(to_rate) OVER (PARTITION BY location_key, equipment_key ORDER BY connect_seq) AS from_rate
    FROM (
        SELECT {PAIR_KEYS}, connect_seq, min({key("rate_code")}) AS to_rate
        FROM {lighting_rows_sql("rate_history")} WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
    )
) WHERE from_rate <> to_rate GROUP BY from_rate, to_rate
"""

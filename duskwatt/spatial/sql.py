"""What the spatial analyses must return, stated plainly in DuckDB SQL. The tests compare the two."""

from duskwatt.operators.sql import (
    FILTER_SUBTYPE,
    IDENTIFIED_LIGHTS,
    IS_MEASURED,
    MONTHS,
    STREET_ESTIMATES,
    key,
)

_HAS_POSITION = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)"

_LIGHTS = f"""
SELECT object_id_1 AS id, latitude, longitude, nullif({key("pole")}, '') AS pole_key,
       if(length({key("circuit")}) > 2, {key("circuit")}, NULL) AS circuit_key
FROM ({IDENTIFIED_LIGHTS}) WHERE {_HAS_POSITION}
"""


def _pairs_within_sql(metres: int) -> str:
    """All ordered pairs of `lights` within a distance. A degree of latitude is over 111 km."""
    return f"""
    SELECT a.id AS id, b.id AS other, coalesce(a.pole_key = b.pole_key, false) AS same_pole,
           2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
           ))) AS distance_m
    FROM lights a JOIN lights b
        ON b.latitude BETWEEN a.latitude - {metres} / 111000 AND a.latitude + {metres} / 111000
    WHERE a.id <> b.id AND distance_m <= {metres}
    """


COLOCATED_LIGHTS = f"""
WITH lights AS ({_LIGHTS})
SELECT id AS first_id, other AS second_id, distance_m, same_pole FROM ({_pairs_within_sql(3)}) WHERE id < other
"""

NEAREST_CIRCUIT_FILL = f"""
WITH lights AS ({_LIGHTS}),
nearest AS (
    SELECT near.id, other, circuit_key, distance_m FROM ({_pairs_within_sql(200)}) near JOIN lights ON other = lights.id
    WHERE circuit_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY near.id ORDER BY round(distance_m, 3), other) = 1
)
SELECT id AS object_id_1, other AS neighbour_id, nearest.circuit_key, distance_m
FROM lights LEFT JOIN nearest USING (id) WHERE lights.circuit_key IS NULL
"""

LIGHTING_RUNS = f"""
WITH RECURSIVE lights AS ({_LIGHTS}), links AS MATERIALIZED ({_pairs_within_sql(50)}),
labels(id, run_id) USING KEY (id) AS (
    SELECT id, id FROM lights
    UNION ALL
    SELECT other, min(labels.run_id)
    FROM labels JOIN links USING (id) JOIN recurring.labels held ON held.id = other
    WHERE labels.run_id < held.run_id GROUP BY ALL
)
SELECT id AS object_id_1, run_id, count(*) OVER (PARTITION BY run_id) AS run_lights,
       count(DISTINCT circuit_key) OVER (PARTITION BY run_id) AS run_circuits
FROM labels JOIN lights USING (id)
"""

CIRCUIT_SPREAD = f"""
WITH RECURSIVE lights AS ({_LIGHTS}), links AS MATERIALIZED ({_pairs_within_sql(50)}),
reached(id, hops, source_id) USING KEY (id) AS (
    SELECT id, 0, id FROM lights WHERE circuit_key IS NOT NULL
    UNION ALL
    SELECT other, min(hops) + 1, min(source_id) FROM reached JOIN links USING (id)
    WHERE other NOT IN (SELECT id FROM recurring.reached) GROUP BY ALL
)
SELECT lights.id AS object_id_1, hops, source_id, source.circuit_key
FROM lights LEFT JOIN reached USING (id) LEFT JOIN lights source ON source.id = source_id
WHERE lights.circuit_key IS NULL
"""

LIGHTING_LOAD_GRID = f"""
WITH cells AS (
    SELECT floor(latitude * 100)::INTEGER AS cell_row, floor(longitude * 100)::INTEGER AS cell_col,
           count(*) AS lights, coalesce(sum(est_kwh), 0)::BIGINT AS total_kwh
    FROM ({STREET_ESTIMATES}) WHERE month_num = 3 AND {_HAS_POSITION} GROUP BY ALL
)
SELECT own.*, sum(around.total_kwh)::BIGINT AS neighbourhood_kwh
FROM cells own JOIN cells around ON around.cell_row BETWEEN own.cell_row - 1 AND own.cell_row + 1
                                AND around.cell_col BETWEEN own.cell_col - 1 AND own.cell_col + 1
GROUP BY ALL
"""

ALMANAC_BIAS = f"""
WITH demand AS (
    SELECT {key("substation")} AS substation_key, if({_HAS_POSITION}, floor(latitude * 10 + 0.5) / 10, NULL) AS north,
           sum(if({IS_MEASURED}, kwh_hr, if(wattage > 0, wattage / 1000, 0))) AS load_kw
    FROM ({FILTER_SUBTYPE}) GROUP BY ALL
), sun AS (
    SELECT month(DATE '2023-01-01' + day::INTEGER) AS month_num, 2 * pi() * day / 365 AS t,
           0.006918 - 0.399912 * cos(t) + 0.070257 * sin(t) - 0.006758 * cos(2 * t) + 0.000907 * sin(2 * t)
           - 0.002697 * cos(3 * t) + 0.00148 * sin(3 * t) AS tilt
    FROM range(365) days(day)
), nights AS (
    SELECT north, month_num, sum(24 - 2 * degrees(acos(least(1, greatest(-1,
               cos(radians(90.833)) / cos(radians(north)) / cos(tilt) - tan(radians(north)) * tan(tilt)
           )))) / 15) AS local_hours
    FROM (SELECT DISTINCT north FROM demand), sun GROUP BY ALL
)
SELECT substation_key, month_num, sum(load_kw * hours) AS almanac_kwh,
       sum(load_kw * coalesce(local_hours, hours)) AS local_kwh, almanac_kwh / nullif(local_kwh, 0) - 1 AS bias
FROM (FROM demand, {MONTHS}) LEFT JOIN nights USING (north, month_num) GROUP BY substation_key, month_num
"""

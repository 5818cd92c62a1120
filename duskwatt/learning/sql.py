"""The one model with a closed form, stated plainly in DuckDB SQL. The tests compare the two."""

from duskwatt.operators.sql import IS_MEASURED, key

DRAW_CALIBRATION = f"""
SELECT type_key, count(*) FILTER (trains) AS train_rows,
       sum(x * kwh_hr) FILTER (trains) / sum(x * x) FILTER (trains) AS factor,
       count(*) FILTER (NOT measured) AS unmeasured_rows,
       factor * coalesce(sum(x) FILTER (NOT measured), 0) AS calibrated_kw
FROM (
    SELECT {key("light_type")} AS type_key, kwh_hr, wattage / 1000 AS x, coalesce({IS_MEASURED}, false) AS measured,
           measured AND kwh_hr > wattage / 2000 AND kwh_hr < wattage / 500 AS trains
    FROM street_lights WHERE wattage > 0
) GROUP BY 1 HAVING train_rows > 0
"""

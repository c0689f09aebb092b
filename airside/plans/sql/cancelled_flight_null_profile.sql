WITH taken AS (
    SELECT * EXCLUDE (wlatitude_deg, wlongitude_deg) REPLACE (coalesce(securitydelay, 0) AS securitydelay)
    FROM flights_with_weather
    WHERE year > 2008 AND cancelled = 1 AND wlatitude_deg IS NOT NULL AND wlongitude_deg IS NOT NULL
)
SELECT name AS column_name, (SELECT count(*) FROM taken) AS n_rows, value AS n_nulls
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM taken) ON COLUMNS(*))

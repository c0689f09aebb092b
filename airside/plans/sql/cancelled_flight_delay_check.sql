WITH delays AS (
    SELECT cause, delay
    FROM (SELECT * FROM flights_middle UNION ALL BY NAME SELECT * EXCLUDE (crs_arr_time) FROM flights_recent)
    UNPIVOT (delay FOR cause IN (carrier_delay, weather_delay, nas_delay, late_aircraft_delay))
    WHERE cancelled = 1
)
SELECT cause, coalesce(sum(delay), 0) AS total_minutes, count(*) FILTER (delay > 0) AS n_positive,
       max(n_positive) OVER () > 0 AS has_delays
FROM (VALUES ('carrier_delay'), ('weather_delay'), ('nas_delay'), ('late_aircraft_delay')) causes (cause)
LEFT JOIN delays USING (cause)
GROUP BY cause

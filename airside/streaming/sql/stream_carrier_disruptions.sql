SELECT op_carrier,
       CASE WHEN regexp_full_match(fl_date, '\d{4}-\d\d-\d\d') AND TRY_CAST(fl_date AS DATE) >= DATE '0001-01-01'
            THEN fl_date[:7] END AS month,
       count(*) AS n_flights,
       count(*) FILTER (
           carrier_delay > 0 OR weather_delay > 0 OR nas_delay > 0 OR security_delay > 0 OR late_aircraft_delay > 0
       ) AS n_delayed,
       count(*) FILTER (cancelled = 1) AS n_cancelled, count(*) FILTER (diverted = 1) AS n_diverted
FROM flights_middle
GROUP BY ALL

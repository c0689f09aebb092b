WITH departing AS (
    SELECT origin AS code, count(*) AS n_departures, count(*) FILTER (cancelled = 1) AS n_cancelled,
           count(*) FILTER (is_delayed) AS n_delayed
    FROM flagged_flights
    GROUP BY origin
), arriving AS (
    SELECT dest AS code, count(*) AS n_arrivals FROM flights_unified GROUP BY dest
), main AS (
    SELECT iata_code AS code, *
    FROM airport_dimension
    QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY scheduled_service DESC NULLS LAST, id) = 1
)
SELECT code, name, iso_region, latitude_deg, longitude_deg,
       coalesce(n_departures, 0) AS n_departures, coalesce(n_arrivals, 0) AS n_arrivals,
       coalesce(n_cancelled, 0) AS n_cancelled, coalesce(n_delayed, 0) AS n_delayed
FROM (SELECT * FROM departing FULL JOIN arriving USING (code))
LEFT JOIN main USING (code)
WHERE code IS NOT NULL

WITH outcomes AS (
    SELECT year,
           CASE WHEN wlatitude_deg IS NOT NULL THEN 'matched'
                WHEN date IS NULL THEN 'no_date'
                WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates'
                WHEN crsdephour = 24 THEN 'hour_24'
                WHEN crsdephour IS NULL OR crsdephour NOT BETWEEN 0 AND 23 THEN 'bad_time'
                ELSE 'no_reading' END AS outcome
    FROM flights_with_weather
)
SELECT year, outcome, count(*) AS n_flights, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM outcomes
GROUP BY year, outcome

WITH flown AS (
    SELECT origin, date_trunc('month', date)::DATE AS start_date, last_day(date) AS end_date,
           latitude_deg, longitude_deg, count(*) AS n_flights
    FROM flights_with_coordinates
    WHERE date IS NOT NULL AND latitude_deg IS NOT NULL AND longitude_deg IS NOT NULL
    GROUP BY ALL
)
SELECT f.*, count(response_id) AS n_failed
FROM flown f
LEFT JOIN weather_responses r
       ON r.start_date = f.start_date::VARCHAR
      AND round(r.latitude_deg::VARCHAR::DECIMAL(38, 20), 4) = round(f.latitude_deg::VARCHAR::DECIMAL(38, 20), 4)
      AND round(r.longitude_deg::VARCHAR::DECIMAL(38, 20), 4) = round(f.longitude_deg::VARCHAR::DECIMAL(38, 20), 4)
GROUP BY ALL
HAVING count(*) FILTER (len(hourly.time) > 0) = 0

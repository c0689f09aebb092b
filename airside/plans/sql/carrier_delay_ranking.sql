SELECT uniquecarrier, count(*) FILTER (is_delayed) AS total_delay,
       (row_number() OVER (ORDER BY total_delay DESC, uniquecarrier NULLS LAST))::INTEGER AS position
FROM flagged_flights
GROUP BY uniquecarrier

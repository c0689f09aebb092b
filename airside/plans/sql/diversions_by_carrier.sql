SELECT uniquecarrier, description, count(*) AS diverted,
       (row_number() OVER (ORDER BY count(*) DESC, uniquecarrier))::INTEGER AS position
FROM flights_early f
LEFT JOIN carriers ON code = uniquecarrier
WHERE f.diverted = 1 AND uniquecarrier IS NOT NULL
GROUP BY uniquecarrier, description

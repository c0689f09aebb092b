SELECT uniquecarrier, year, description, count(*) AS n_delayed
FROM flagged_flights
LEFT JOIN carriers ON code = uniquecarrier
WHERE is_delayed AND year IS NOT NULL AND uniquecarrier IS NOT NULL
GROUP BY ALL

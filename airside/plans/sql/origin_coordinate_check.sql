SELECT origin,
       CASE WHEN n_pairs IS NULL THEN 'absent'
            WHEN latitude_deg IS NULL OR longitude_deg IS NULL THEN 'incomplete'
            WHEN n_pairs > 1 THEN 'conflicting' END AS problem,
       count(*) AS n_flights
FROM flights_unified
LEFT JOIN first_coordinates USING (origin)
LEFT JOIN (
    SELECT origin, count(*) AS n_pairs FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM origin_coordinates) GROUP BY origin
) USING (origin)
WHERE origin IS NOT NULL AND problem IS NOT NULL
GROUP BY ALL

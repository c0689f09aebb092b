SELECT f.* REPLACE (coalesce(crsarrtime, 0) AS crsarrtime), longitude_deg, latitude_deg
FROM flights_unified f
LEFT JOIN first_coordinates c ON c.origin = f.origin

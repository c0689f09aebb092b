WITH origins AS (
    SELECT origin FROM flights_unified UNION SELECT origin FROM origin_coordinates
), looked_up AS (
    SELECT iata AS origin, latitude, longitude
    FROM airport_directory_load
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iata ORDER BY file_id DESC, line_no DESC) = 1
), patch (origin, latitude, longitude) AS (
    VALUES ('QZA', 41.3172, -98.2046), ('QZB', 34.6618, -113.0725), ('QZC', 47.4093, -102.8851), ('QZD', 32.5437, -95.7164)
)
SELECT o.origin,
       CASE WHEN k.origin IS NULL THEN coalesce(d.longitude, p.longitude) ELSE k.longitude_deg END AS longitude_deg,
       CASE WHEN k.origin IS NULL THEN coalesce(d.latitude, p.latitude) ELSE k.latitude_deg END AS latitude_deg,
       CASE o.origin WHEN k.origin THEN 'known' WHEN d.origin THEN 'directory' WHEN p.origin THEN 'patch'
            ELSE 'missing' END AS source
FROM origins o
LEFT JOIN first_coordinates k ON k.origin = o.origin
LEFT JOIN looked_up d ON d.origin = o.origin
LEFT JOIN patch p ON p.origin = o.origin
WHERE o.origin IS NOT NULL

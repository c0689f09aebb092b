SELECT origin, longitude_deg, latitude_deg
FROM origin_coordinates
WHERE origin IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY origin)

SELECT *, try_strptime(time, '%Y-%m-%dT%H:%M') AS moment,
       round(TRY_CAST(latitude_deg::VARCHAR AS DECIMAL(38, 20)), 4) AS place_latitude,
       round(TRY_CAST(longitude_deg::VARCHAR AS DECIMAL(38, 20)), 4) AS place_longitude
FROM weather_hourly
WHERE regexp_full_match(time, '\d{4}-\d\d-\d\dT\d\d:\d\d') AND time >= '0001' AND moment IS NOT NULL
  AND latitude_deg IS NOT NULL AND longitude_deg IS NOT NULL

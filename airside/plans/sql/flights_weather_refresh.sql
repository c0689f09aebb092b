SELECT f.*, longitude_deg AS longitude, latitude_deg AS latitude,
       w.* EXCLUDE (full_hour, place_latitude, place_longitude)
FROM departures f
LEFT JOIN coordinates_complete c ON c.origin = f.origin
LEFT JOIN readings_in_force w
       ON full_hour = CASE WHEN crsdephour BETWEEN 0 AND 23 THEN date + to_hours(crsdephour) END
      AND place_latitude = round(TRY_CAST(latitude_deg::VARCHAR AS DECIMAL(38, 20)), 4)
      AND place_longitude = round(TRY_CAST(longitude_deg::VARCHAR AS DECIMAL(38, 20)), 4)

WITH clocks AS (
    SELECT iata, to_minutes(round(timezone * 60)::BIGINT) AS ahead, dst
    FROM airport_directory_load
    WHERE timezone IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iata ORDER BY file_id DESC, line_no DESC) = 1
), rules (dst, zone_name, zone_ahead) AS (
    VALUES ('A', 'America/New_York', to_hours(-5)), ('E', 'Europe/Paris', to_hours(1)),
           ('S', 'America/Sao_Paulo', to_hours(-3)), ('O', 'Australia/Sydney', to_hours(10)),
           ('Z', 'Pacific/Auckland', to_hours(12))
), timed AS (
    SELECT f.*,
           CASE WHEN crsdeptime BETWEEN 0 AND 2400 AND crsdeptime % 100 < 60
                THEN date + to_hours(crsdeptime // 100) + to_minutes(crsdeptime % 100) END AS clock_time,
           clock_time - if(dst = 'E', ahead, zone_ahead) - to_hours(1) AS if_saving,
           timezone(zone_name, timezone('UTC', if_saving)) = if_saving + zone_ahead + to_hours(1) AS is_saving,
           date_trunc('hour', clock_time - ahead + to_minutes(if(is_saving, -30, 30))) AS nearest
    FROM departures f
    LEFT JOIN clocks ON iata = f.origin
    LEFT JOIN rules USING (dst)
)
SELECT f.* EXCLUDE (clock_time, if_saving, is_saving, nearest), longitude_deg AS longitude, latitude_deg AS latitude,
       w.* EXCLUDE (full_hour, place_latitude, place_longitude), strftime(nearest, '%Y-%m-%dT%H') AS utc_hour
FROM timed f
LEFT JOIN first_coordinates c ON c.origin = f.origin
LEFT JOIN readings_in_force w
       ON full_hour = nearest
      AND place_latitude = round(TRY_CAST(latitude_deg::VARCHAR AS DECIMAL(38, 20)), 4)
      AND place_longitude = round(TRY_CAST(longitude_deg::VARCHAR AS DECIMAL(38, 20)), 4)

SELECT date_trunc('hour', moment) AS full_hour, place_latitude, place_longitude,
       temperature_2m, wind_speed_10m, precipitation, rain, snowfall,
       latitude_deg AS wlatitude_deg, longitude_deg AS wlongitude_deg
FROM placed_hours
QUALIFY row_number() OVER (
    PARTITION BY full_hour, place_latitude, place_longitude ORDER BY response_id DESC, hour_no DESC
) = 1

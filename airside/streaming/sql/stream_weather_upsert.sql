SELECT place_latitude::VARCHAR::DOUBLE AS latitude, place_longitude::VARCHAR::DOUBLE AS longitude, time, response_id,
       temperature_2m, wind_speed_10m, precipitation, rain, snowfall, visibility
FROM placed_hours
QUALIFY row_number() OVER (PARTITION BY latitude, longitude, time ORDER BY response_id DESC, hour_no DESC) = 1

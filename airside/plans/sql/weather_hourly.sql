SELECT *
FROM (
    SELECT response_id, generate_subscripts(hourly.time, 1)::INTEGER AS hour_no, unnest(hourly.time) AS time,
           unnest(hourly.temperature_2m) AS temperature_2m, unnest(hourly.wind_speed_10m) AS wind_speed_10m,
           unnest(hourly.precipitation) AS precipitation, unnest(hourly.rain) AS rain,
           unnest(hourly.snowfall) AS snowfall, unnest(hourly.visibility) AS visibility,
           latitude_deg, longitude_deg, start_date, end_date
    FROM weather_responses
)
WHERE hour_no IS NOT NULL

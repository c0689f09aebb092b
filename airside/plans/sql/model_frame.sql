SELECT *
FROM (
    SELECT date, uniquecarrier, flightnum, origin, year, month, dayofmonth, crsdeptime, crsarrtime, crselapsedtime,
           distance, temperature_2m, wind_speed_10m, precipitation, rain, snowfall,
           if(cancelled = 1, 1, 0) AS is_cancelled, if(cancellationcode = 'B', 1, 0) AS weather_cancelled,
           if(weatherdelay > 15, 1, 0) AS weather_delayed
    FROM flights_with_weather
    WHERE year > 2008 AND wlatitude_deg IS NOT NULL AND wlongitude_deg IS NOT NULL
)
WHERE COLUMNS(* EXCLUDE (uniquecarrier, flightnum)) IS NOT NULL

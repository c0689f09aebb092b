SELECT origin, CASE WHEN snowfall > 0 THEN 'snow' WHEN precipitation > 0 THEN 'rain' ELSE 'dry' END AS condition,
       count(*) AS n_flights, count(*) FILTER (cancelled = 1) AS n_cancelled,
       count(*) FILTER (cancellationcode = 'B') AS n_weather_cancelled,
       count(*) FILTER (weatherdelay > 15) AS n_weather_delayed,
       n_cancelled / n_flights AS cancel_rate, avg(depdelay) AS mean_depdelay
FROM flights_with_weather
WHERE precipitation IS NOT NULL
GROUP BY origin, condition

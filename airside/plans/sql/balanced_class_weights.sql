WITH labelled AS (
    SELECT if(weather_delay > 15, 1, 0) AS weather_delayed, if(cancellation_code = 'B', 1, 0) AS weather_cancelled
    FROM (
        SELECT weather_delay, cancellation_code FROM flights_middle
        UNION ALL SELECT weather_delay, cancellation_code FROM flights_recent
    )
)
SELECT target, label, count(*) AS n_rows, sum(count(*)) OVER w / (count(*) OVER w * count(*)) AS weight
FROM labelled
UNPIVOT (label FOR target IN (weather_delayed, weather_cancelled))
GROUP BY target, label
WINDOW w AS (PARTITION BY target)

SELECT * EXCLUDE (first_day), year(first_day)::INTEGER AS year, month(first_day)::INTEGER AS month
FROM (SELECT *, date_trunc('month', TRY_CAST(start_date AS DATE))::DATE AS first_day FROM weather_hourly)
WHERE start_date = first_day::VARCHAR AND end_date = last_day(first_day)::VARCHAR

SELECT year, month, make_date(year, month, 1) AS start_date, last_day(make_date(year, month, 1)) AS end_date,
       count(*) AS n_rows, count(DISTINCT response_id) AS n_responses
FROM whole_month_hours
WHERE year BETWEEN 1987 AND 2023
GROUP BY year, month

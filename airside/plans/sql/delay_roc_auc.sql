-- The rank-sum form, with tied scores sharing their mean rank.
WITH scoped AS (
    SELECT unnest(['all', 'carrier:' || op_carrier]) AS scope, dep_delay, actual FROM late_arrival_predictions
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY scope ORDER BY dep_delay)
              + (count(*) OVER (PARTITION BY scope, dep_delay) - 1) / 2 AS mean_rank
    FROM scoped
)
SELECT scope, count(*) FILTER (actual = 1) AS n_positive, count(*) FILTER (actual = 0) AS n_negative,
       (sum(mean_rank * actual) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM (SELECT * FROM ranked UNION ALL BY NAME SELECT 'all' AS scope)
WHERE scope IS NOT NULL
GROUP BY scope

WITH totals AS (
    SELECT uniquecarrier, count(*) FILTER (cancellationcode <> '') AS n_coded,
           coalesce(sum(cancelled) FILTER (cancellationcode <> ''), 0)::BIGINT AS cancelled,
           count(*) FILTER (cancelled = 1 AND coalesce(cancellationcode, '') = '') AS n_uncoded
    FROM flights_early
    WHERE uniquecarrier IS NOT NULL
    GROUP BY uniquecarrier
)
SELECT uniquecarrier, description, n_coded, cancelled, n_uncoded,
       (row_number() OVER (ORDER BY cancelled DESC, uniquecarrier))::INTEGER AS position
FROM totals
LEFT JOIN carriers ON code = uniquecarrier
WHERE n_coded > 0

WITH operations AS (
    SELECT uniquecarrier, year, count(*) AS n_flights, count(*) FILTER (is_delayed) AS n_delayed,
           count(*) FILTER (cancelled = 1) AS n_cancelled, count(*) FILTER (diverted = 1) AS n_diverted
    FROM flagged_flights
    WHERE uniquecarrier IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
), opinions AS (
    SELECT code, date[:4] AS digits, count(*) AS n_documents, avg(sentiment) AS mean_sentiment
    FROM voice_documents
    JOIN document_sentiment USING (kind, arrival_no, code)
    GROUP BY ALL
)
SELECT o.*, description,
       (SELECT min(rank) FROM airline_ranking_load r WHERE unique_carrier = uniquecarrier AND r.year = o.year) AS best_rank,
       coalesce(n_documents, 0) AS n_documents, mean_sentiment
FROM operations o
LEFT JOIN carriers c ON c.code = uniquecarrier
LEFT JOIN opinions v ON v.code = uniquecarrier AND digits = printf('%04d', year)

SELECT code, rating, count(*) AS n_reviews, count(*) FILTER (recommend = 'yes') AS n_recommended,
       avg(stemmed.sentiment) AS mean_sentiment, avg(coalesce(written.sentiment, 0)) AS mean_raw_sentiment
FROM document_sentiment stemmed
JOIN airline_reviews USING (arrival_no)
LEFT JOIN (SELECT * FROM delivered_sentiment WHERE form = 'written') written USING (kind, arrival_no)
WHERE kind = 'reviews'
GROUP BY ALL

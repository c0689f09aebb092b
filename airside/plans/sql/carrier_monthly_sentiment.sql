SELECT code, kind, date[:7] AS month, count(*) AS n_documents,
       count(*) FILTER (sentiment > 0) AS n_positive, count(*) FILTER (sentiment < 0) AS n_negative,
       avg(sentiment) AS mean_sentiment, median(sentiment) AS median_sentiment
FROM voice_documents
JOIN document_sentiment USING (kind, arrival_no, code)
GROUP BY ALL

SELECT kind, arrival_no, code, coalesce(n_scored, 0) AS n_scored, coalesce(sentiment, 0) AS sentiment
FROM voice_documents
LEFT JOIN (SELECT * FROM delivered_sentiment WHERE form = 'stemmed') USING (kind, arrival_no)

SELECT code, kind, term, sum(tf)::BIGINT AS term_count, count(*) AS doc_count, ln((1 + n) / (1 + count(*))) + 1 AS idf
FROM term_frequencies
JOIN (SELECT code, kind, count(*) AS n FROM voice_documents GROUP BY ALL) USING (code, kind)
WHERE kind <> 'reviews'
GROUP BY code, kind, term, n
QUALIFY row_number() OVER (PARTITION BY code, kind ORDER BY term_count DESC, term) <= 50

WITH totals AS (
    SELECT kind, arrival_no, lang, count(*) AS hits
    FROM delivered_words
    JOIN (SELECT word, unnest(list_distinct(langs)) AS lang FROM lexicon) USING (word)
    WHERE part = 'body'
    GROUP BY kind, arrival_no, lang
    QUALIFY hits = max(hits) OVER (PARTITION BY kind, arrival_no)
)
SELECT kind, arrival_no, CASE WHEN count(lang) = 1 THEN min(lang) END AS lang, coalesce(max(hits), 0) AS hits,
       count(lang) = 1 AND min(lang) = 'en' AS is_english
FROM delivered_texts
LEFT JOIN totals USING (kind, arrival_no)
WHERE part = 'body'
GROUP BY kind, arrival_no

WITH neighbours AS (
    SELECT kind, arrival_no, stem, lead(stem) OVER (PARTITION BY kind, arrival_no ORDER BY place) AS follower
    FROM delivered_stems
    WHERE len(stem) > 1
)
SELECT kind, arrival_no, code, term, count(*) AS tf
FROM (SELECT kind, arrival_no, unnest([stem, stem || ' ' || follower]) AS term FROM neighbours)
JOIN voice_documents USING (kind, arrival_no)
WHERE term IS NOT NULL
GROUP BY ALL

SELECT kind, arrival_no, date, code, coalesce(string_agg(stem, ' ' ORDER BY place), '') AS content
FROM (
    SELECT 'posts' AS kind, * FROM posts_clean
    UNION ALL SELECT 'comments', * FROM comments_clean
    UNION ALL SELECT 'reviews', * FROM reviews_clean
)
LEFT JOIN delivered_stems USING (kind, arrival_no)
GROUP BY kind, arrival_no, date, code

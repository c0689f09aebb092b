SELECT code, content, count(*) AS n_copies
FROM (
    SELECT code, content FROM comments_clean
    UNION ALL SELECT code, p.content || ' ' || p.title FROM posts_clean JOIN forum_posts p USING (arrival_no)
)
GROUP BY ALL

SELECT c.id, c.arrival_no, c.date, p.code, c.content
FROM (
    SELECT * FROM forum_comments WHERE COLUMNS(*)::VARCHAR <> '' QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY id)
) c
JOIN standing_posts p ON p.id = c.post_id
WHERE c.content <> '[deleted]'

WITH posts AS (
    SELECT * FROM timed_posts QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY id)
), comments AS (
    SELECT * FROM forum_comments QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY id)
), taken AS (
    SELECT *
    FROM (SELECT *, posted::DATE + unnest(range(8))::INTEGER AS run_date FROM posts)
    WHERE isodow(run_date) = 7 AND posted BETWEEN run_date - INTERVAL 7 DAY AND run_date
      AND subreddit IN (SELECT alias FROM carrier_aliases)
)
SELECT run_date, 'posts' AS kind, id, id AS post_id, date, content, username, score FROM taken
UNION ALL
SELECT run_date, 'comments', c.id, c.post_id, c.date, c.content, c.username, c.score
FROM taken p
JOIN comments c ON c.post_id = p.id
WHERE p.comment_count > 0 AND c.username <> 'AutoModerator'

SELECT arrival_no, nullif(id, '') AS id, date, epoch(posted)::BIGINT AS created_utc, nullif(title, '') AS title,
       nullif(content, '') AS selftext, score, comment_count AS num_comments
FROM timed_posts
WHERE posted >= TIMESTAMP '2023-08-01'

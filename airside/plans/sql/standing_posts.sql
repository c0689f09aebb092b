SELECT p.*, code
FROM (
    SELECT * FROM forum_posts WHERE COLUMNS(*)::VARCHAR <> '' QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY id)
) p
JOIN carrier_aliases ON alias = subreddit

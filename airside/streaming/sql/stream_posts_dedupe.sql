SELECT * FROM forum_posts QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY id)

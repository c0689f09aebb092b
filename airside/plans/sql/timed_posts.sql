SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND date >= '0001'
               THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS posted
FROM forum_posts

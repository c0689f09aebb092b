SELECT id, arrival_no, date, code, title || ' ' || content AS content
FROM standing_posts p
WHERE p.title <> '[deleted]' AND p.content <> '[deleted]'

SELECT *, regexp_extract_all(
           regexp_replace(lower(text), '[^\pL\p{Nl}\p{No}_\pZ\t-\r\x85]', '', 'g'), '[^\pZ\t-\r\x85]+'
       ) AS words
FROM (
    SELECT 'posts' AS kind, arrival_no, 'title' AS part, title AS text FROM forum_posts
    UNION ALL SELECT 'posts', arrival_no, 'body', content FROM forum_posts
    UNION ALL SELECT 'comments', arrival_no, 'body', content FROM forum_comments
    UNION ALL SELECT 'reviews', arrival_no, 'title', title FROM airline_reviews
    UNION ALL SELECT 'reviews', arrival_no, 'body', review FROM airline_reviews
)

SELECT kind, arrival_no, part, word,
       row_number() OVER (PARTITION BY kind, arrival_no ORDER BY part = 'body', place_in_part) AS place
FROM (
    SELECT kind, arrival_no, part, unnest(words) AS word, generate_subscripts(words, 1) AS place_in_part
    FROM delivered_texts
)

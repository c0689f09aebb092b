SELECT f.*, tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY f.kind, arrival_no)) AS weight
FROM term_frequencies f
JOIN term_vocabulary v ON v.code = f.code AND v.term = f.term AND v.kind = replace(f.kind, 'reviews', 'posts')

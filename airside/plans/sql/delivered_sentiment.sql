-- The polarity of every delivered text in two forms: as stems without stop words, and as written.
WITH tokens AS (
    SELECT 'stemmed' AS form, kind, arrival_no, place, stem AS word FROM delivered_stems
    UNION ALL SELECT 'written', kind, arrival_no, place, word FROM delivered_words
), effects AS (
    SELECT *, CASE WHEN valence IS NULL THEN coalesce(boost, 0) ELSE 0 END AS push,
           CASE WHEN valence IS NULL AND is_negator THEN -0.74 ELSE 1 END::DOUBLE AS flip
    FROM tokens
    LEFT JOIN lexicon USING (word)
), surroundings AS (
    SELECT form, kind, arrival_no, valence,
           lag(push, 1, 0) OVER w AS push1, lag(push, 2, 0) OVER w AS push2, lag(push, 3, 0) OVER w AS push3,
           lag(flip, 1, 1) OVER w AS flip1, lag(flip, 2, 1) OVER w AS flip2, lag(flip, 3, 1) OVER w AS flip3
    FROM effects
    WINDOW w AS (PARTITION BY form, kind, arrival_no ORDER BY place)
), scores AS (
    SELECT *, (valence + if(valence < 0, -1, 1) * push1) * flip1 AS score1,
           (score1 + if(score1 < 0, -1, 1) * push2 * 0.95) * flip2 AS score2,
           (score2 + if(score2 < 0, -1, 1) * push3 * 0.9) * flip3 AS score
    FROM surroundings
)
SELECT form, kind, arrival_no, count(score) AS n_scored, round(sum(score) / sqrt(pow(sum(score), 2) + 15), 4) AS sentiment
FROM scores
GROUP BY ALL

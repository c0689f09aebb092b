SELECT *, concat_ws(',', CASE WHEN year IS NULL THEN 'year' END, CASE WHEN rank IS NULL THEN 'rank' END,
                    CASE WHEN airline IS NULL THEN 'airline' END,
                    CASE WHEN unique_carrier IS NULL THEN 'unique_carrier' END) AS missing
FROM (
    SELECT * REPLACE (nullif(airline, '') AS airline, nullif(unique_carrier, '') AS unique_carrier)
    FROM airline_ranking_load
)
WHERE missing <> ''

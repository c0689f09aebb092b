WITH entries AS (
    SELECT file_id, unnest(json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]')) AS entry
    FROM landed_files
    WHERE kind = 'ranking_json' AND ends_with(path, '.json')
), named AS (
    SELECT file_id,
           CASE WHEN json_type(entry, '$[0]') LIKE '%BIGINT' THEN TRY_CAST(entry ->> 0 AS INTEGER) END AS year,
           CASE WHEN json_type(entry, '$[1]') LIKE '%BIGINT' THEN TRY_CAST(entry ->> 1 AS INTEGER) END AS rank,
           entry ->> 2 AS airline
    FROM entries
    WHERE json_type(entry) = 'ARRAY'
)
SELECT named.*, code AS unique_carrier FROM named LEFT JOIN carrier_aliases ON alias = airline

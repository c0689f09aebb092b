WITH lines AS (
    SELECT file_id, generate_subscripts(pieces, 1)::INTEGER AS line_no, unnest(pieces) AS line
    FROM (SELECT file_id, regexp_split_to_array(body, '\r?\n') AS pieces FROM landed_files WHERE kind = 'airport_directory')
), split AS (
    SELECT file_id, line_no,
           [nullif(nullif(CASE WHEN cell LIKE ',"%' THEN replace(cell[3:-2], '""', '"') ELSE cell[2:] END, ''), '\N')
            FOR cell IN regexp_extract_all(',' || line, ',("([^"]|"")*"|[^,]*)')] AS f
    FROM lines
)
SELECT file_id, line_no, TRY_CAST(regexp_extract(f[1], '^[+-]?\d+$') AS BIGINT) AS id,
       f[2] AS name, f[3] AS city, f[4] AS country, f[5] AS iata, f[6] AS icao,
       TRY_CAST(regexp_extract(f[7], '^[-+.eE\d]+$') AS DOUBLE) AS latitude,
       TRY_CAST(regexp_extract(f[8], '^[-+.eE\d]+$') AS DOUBLE) AS longitude,
       TRY_CAST(regexp_extract(f[9], '^[+-]?\d+$') AS INTEGER) AS altitude,
       TRY_CAST(regexp_extract(f[10], '^[-+.eE\d]+$') AS DOUBLE) AS timezone,
       f[11] AS dst, f[12] AS tz, f[13] AS type, f[14] AS source
FROM split
WHERE len(f) = 14

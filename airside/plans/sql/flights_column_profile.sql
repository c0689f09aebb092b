WITH cells AS (
    SELECT 'flights_early' AS table_name, * FROM (
        UNPIVOT (SELECT {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM flights_early) ON COLUMNS(*))
    UNION ALL SELECT 'flights_middle', * FROM (
        UNPIVOT (SELECT {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM flights_middle) ON COLUMNS(*))
    UNION ALL SELECT 'flights_recent', * FROM (
        UNPIVOT (SELECT {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM flights_recent) ON COLUMNS(*))
)
SELECT c.table_name, column_name, ordinal_position::INTEGER AS position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
       count(name) AS n_rows, count(name) - count(value.text) AS n_nulls,
       count(DISTINCT if(value = {'type': 'DOUBLE', 'text': '-0.0'}, '0.0', value.text)) AS n_distinct
FROM information_schema.columns c
LEFT JOIN cells ON cells.table_name = c.table_name AND name = column_name
WHERE c.table_name IN ('flights_early', 'flights_middle', 'flights_recent')
GROUP BY ALL

WITH levels AS (
    SELECT coalesce(list_sort(list_distinct(list(op_carrier)))[2:], []) AS kept FROM flights_middle
)
SELECT fl_date, op_carrier, op_carrier_fl_num, origin, dest, crs_dep_time,
       [if(level = op_carrier, 1, 0) FOR level IN kept] AS indicators,
       CASE WHEN list_contains(kept, op_carrier) THEN 'Carrier_' || op_carrier END AS hot_column
FROM (SELECT *, (SELECT kept FROM levels) AS kept FROM flights_middle)

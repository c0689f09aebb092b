SELECT op_carrier, dep_delay, (arr_delay > 15)::INTEGER AS actual, (dep_delay > 15)::INTEGER AS predicted
FROM flights_middle
WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL

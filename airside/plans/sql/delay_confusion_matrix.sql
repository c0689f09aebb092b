SELECT actual, predicted, count(dep_delay) AS n_flights
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) pairs (actual, predicted)
LEFT JOIN late_arrival_predictions USING (actual, predicted)
GROUP BY actual, predicted

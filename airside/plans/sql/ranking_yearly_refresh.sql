SELECT * FROM airline_ranking_load WHERE year IS NOT NULL QUALIFY file_id = max(file_id) OVER (PARTITION BY year)

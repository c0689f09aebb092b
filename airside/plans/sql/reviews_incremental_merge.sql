SELECT arrival_no, airline, username, title, published_date, rating, verified, review, recommend,
       max(arrival_no) OVER copies AS last_arrival_no
FROM airline_reviews
WINDOW copies AS (PARTITION BY airline, username, title, published_date)
QUALIFY arrival_no = min(arrival_no) OVER copies

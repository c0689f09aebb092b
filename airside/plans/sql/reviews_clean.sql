WITH first_copies AS (
    SELECT * FROM airline_reviews
    QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY airline, username, title, published_date)
), dated AS (
    SELECT *, regexp_extract(published_date, '^(\d\d?)(?:st|nd|rd|th)? ([A-Za-z]+) (\d{4})$', ['d', 'm', 'y']) AS parts,
           try_strptime(parts['d'] || ' ' || parts['m'] || ' ' || parts['y'], '%d %B %Y') AS day
    FROM first_copies
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT md5(md5(airline) || md5(username) || md5(title) || md5(published_date)) AS id, arrival_no,
       strftime(day, '%Y-%m-%d %H:%M:%S') AS date, code, title || ' ' || review AS content
FROM dated
JOIN carrier_aliases ON alias = airline
WHERE year(day) >= 1 AND title NOT IN ('', '[deleted]') AND review NOT IN ('', '[deleted]')

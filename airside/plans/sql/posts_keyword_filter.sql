SELECT arrival_no, id, subreddit,
       array_to_string([word FOR word IN ['usa', 'us', 'america'] IF contains(lower(content), word)], ',') AS matched
FROM forum_posts
WHERE regexp_matches(lower(content), 'usa|us|america')

-- The first 30 texts of each accepted game's latest reviews reply, provided that every element has one.
-- uses: unwrap_details
WITH replies AS (
    SELECT appid, [CASE WHEN json_type(entry, '$.review') = 'VARCHAR' THEN entry ->> 'review' END
                   FOR entry IN json_extract(body, '$.reviews[*]')] AS texts
    FROM latest_replies
    WHERE feed = 'reviews'
)
SELECT appid, CASE WHEN list_count(texts) = len(texts) THEN texts[1:30] ELSE [] END AS reviews,
       len(reviews) AS n_reviews
FROM unwrap_details LEFT JOIN replies USING (appid)

-- The feeds that have answered for each game.
WITH arrivals AS (
    SELECT appid, list(feed) AS feeds, min(first_at) AS first_fetched_at, max(first_at) AS last_at
    FROM (
        SELECT appid, feed, min(fetched_at) AS first_at
        FROM responses
        WHERE status = 200 AND feed IN ('details', 'stats', 'store', 'reviews')
        GROUP BY appid, feed
    )
    GROUP BY appid
)
SELECT appid, CAST(len(feeds) AS INT) AS n_feeds,
       [feed FOR feed IN ['details', 'reviews', 'stats', 'store'] IF NOT list_contains(feeds, feed)] AS missing_feeds,
       first_fetched_at, CASE WHEN n_feeds = 4 THEN last_at END AS completed_at
FROM arrivals

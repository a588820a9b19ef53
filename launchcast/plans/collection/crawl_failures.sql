-- The fetches without status 200, for the listing and for each of the four feeds.
SELECT feed, count(DISTINCT fetch_id) AS n_failed
FROM (
    SELECT 'listing' AS feed, fetch_id, status FROM listing_pages
    UNION ALL
    SELECT feed, fetch_id, status FROM responses WHERE feed IN ('details', 'stats', 'store', 'reviews')
)
WHERE status IS DISTINCT FROM 200
GROUP BY feed

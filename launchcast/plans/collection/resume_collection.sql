-- The feeds in which a listed game needs a status-200 response and has none.
-- uses: list_games, unwrap_details
WITH needed AS (
    SELECT appid, 'details' AS feed FROM list_games
    UNION ALL
    SELECT appid, unnest(['stats', 'store', 'reviews']) FROM list_games SEMI JOIN unwrap_details USING (appid)
)
SELECT appid, feed, count(DISTINCT fetch_id) AS n_attempts,
       first(status ORDER BY fetched_at DESC, fetch_id DESC) AS last_status, max(fetched_at) AS last_fetched_at
FROM (FROM needed ANTI JOIN latest_replies USING (appid, feed)) LEFT JOIN responses USING (appid, feed)
GROUP BY appid, feed

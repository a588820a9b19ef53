-- The current statistics records once a crawl's strictly newer ones have replaced them.
-- uses: current_stats, unpack_stats
WITH winners AS (
    SELECT appid, CASE WHEN stored.fetched_at IS NULL THEN 'inserted' ELSE 'updated' END AS change,
           incoming.* EXCLUDE (appid, n_tags)
    FROM unpack_stats AS incoming LEFT JOIN current_stats AS stored USING (appid)
    WHERE stored.fetched_at IS NULL OR incoming.fetched_at > stored.fetched_at
)
FROM winners
UNION ALL
SELECT appid, 'kept', fetched_at, developer, publisher, positive, negative, owners, price, initialprice, ccu
FROM current_stats ANTI JOIN winners USING (appid)

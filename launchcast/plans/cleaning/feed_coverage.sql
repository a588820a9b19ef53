-- Repeats, matches and orphans of each side feed.
-- uses: flatten_details
WITH per_game AS (
    SELECT feed, appid, count(*) AS n_rows, count(DISTINCT record_id) AS n_records
    FROM (
        SELECT 'game_stats' AS feed, appid, fetch_id AS record_id FROM game_stats
        UNION ALL SELECT 'store_pages', appid, fetch_id FROM store_pages
        UNION ALL SELECT 'user_reviews', appid, review_id FROM user_reviews
    )
    GROUP BY feed, appid
), games AS (
    SELECT appid FROM flatten_details WHERE type = 'game' AND NOT coming_soon
)
SELECT feed, CAST(sum(n_rows) AS BIGINT) AS n_rows, CAST(sum(n_records) AS BIGINT) AS n_records, count(*) AS n_games,
       max(per_game.n_records) AS max_records_per_game, count(*) FILTER (appid IN (FROM games)) AS n_matched,
       (SELECT count(*) FROM games) - count(*) FILTER (appid IN (FROM games)) AS n_missing,
       count(*) FILTER (appid NOT IN (SELECT appid FROM flatten_details)) AS n_orphans
FROM per_game
GROUP BY feed

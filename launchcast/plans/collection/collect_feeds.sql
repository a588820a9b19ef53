-- Which feed files hold each listed game.
-- uses: list_games, unpack_stats, unpack_reviews
SELECT appid, name, n_reviews IS NOT NULL AS accepted, appid IN (SELECT appid FROM unpack_stats) AS has_stats,
       accepted AND appid IN (SELECT appid FROM latest_replies WHERE feed = 'store') AS has_store_page, n_reviews
FROM list_games LEFT JOIN unpack_reviews USING (appid)

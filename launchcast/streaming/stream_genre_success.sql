-- Each genre's games and successes under their latest statistics records.
-- uses: clean_catalog
SELECT genre, count(*) AS n_games, count(*) FILTER (is_successful = 1) AS n_successful,
       count(*) FILTER (is_successful IS NULL) AS n_unlabelled, n_successful / n_games AS success_rate
FROM (SELECT unnest(genres) AS genre, is_successful FROM clean_catalog SEMI JOIN game_stats USING (appid))
GROUP BY genre

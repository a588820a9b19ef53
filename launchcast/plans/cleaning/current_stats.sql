-- Each game's latest statistics record.
FROM game_stats
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY fetched_at DESC, fetch_id DESC) = 1

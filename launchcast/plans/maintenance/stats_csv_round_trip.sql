-- The statistics feed unchanged, except that empty text is null.
SELECT fetch_id, fetched_at, appid, nullif(COLUMNS(* EXCLUDE (fetch_id, fetched_at, appid)), '') AS "\0"
FROM game_stats

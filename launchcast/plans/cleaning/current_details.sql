-- Each product's latest details record under its resolved id.
FROM (SELECT * REPLACE (coalesce(nullif(appid, 0), store_appid) AS appid) FROM game_details)
WHERE appid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY fetched_at DESC, fetch_id DESC) = 1

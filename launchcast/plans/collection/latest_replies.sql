-- Each game's latest status-200 response per feed. The body is null unless it is one JSON object.
SELECT appid, feed, fetched_at, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS body
FROM responses
WHERE status = 200
QUALIFY row_number() OVER (PARTITION BY appid, feed ORDER BY fetched_at DESC, fetch_id DESC) = 1

-- The accepted games' latest statistics replies that are an object with members.
-- uses: unwrap_details
SELECT appid, fetched_at, body ->> 'developer' AS developer, body ->> 'publisher' AS publisher,
       body ->> 'positive' AS positive, body ->> 'negative' AS negative, body ->> 'owners' AS owners,
       body ->> 'price' AS price, body ->> 'initialprice' AS initialprice, body ->> 'ccu' AS ccu,
       coalesce(len(list_distinct(json_keys(body, '$.tags'))), 0) AS n_tags
FROM latest_replies SEMI JOIN unwrap_details USING (appid)
WHERE feed = 'stats' AND len(json_keys(body)) > 0

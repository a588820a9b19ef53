-- The games whose latest details reply is a successful envelope about a game.
-- uses: latest_replies
WITH envelopes AS (
    SELECT appid, fetched_at, json_extract(body, '$."' || appid || '"') AS envelope,
           json_extract(envelope, '$.data') AS data
    FROM latest_replies
    WHERE feed = 'details'
)
SELECT appid, fetched_at,
       CASE WHEN json_type(data, '$.name') = 'VARCHAR' THEN data ->> 'name' END AS name,
       coalesce(json_extract(data, '$.is_free') = 'true', false) AS is_free,
       CASE WHEN is_free THEN 0
            WHEN json_type(data, '$.price_overview.initial') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(data ->> '$.price_overview.initial' AS DOUBLE) / 100 END AS price_usd,
       coalesce(json_extract(data, '$.release_date.coming_soon') = 'true', false) AS coming_soon,
       CASE WHEN json_type(data, '$.release_date.date') = 'VARCHAR' THEN data ->> '$.release_date.date' END
           AS release_text,
       coalesce([CASE WHEN json_type(genre, '$.description') = 'VARCHAR' THEN genre ->> 'description' ELSE '' END
                 FOR genre IN json_extract(data, '$.genres[*]') IF json_type(genre) = 'OBJECT'], []) AS genres
FROM envelopes
WHERE json_extract(envelope, '$.success') = 'true' AND json_extract(data, '$.type') = '"game"'

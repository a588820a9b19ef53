-- Prices and labels before and after a crawl.
-- uses: clean_catalog, upsert_stats_feed
WITH details AS (
    FROM (
        SELECT appid, fetched_at, 0 AS arrival, flat.name, price_usd, flat.type = 'game' AND NOT coming_soon AS released
        FROM flatten_details AS flat JOIN current_details USING (appid)
        UNION ALL
        SELECT appid, fetched_at, 1, name, price_usd, NOT coming_soon FROM unwrap_details
    )
    QUALIFY row_number() OVER (PARTITION BY appid ORDER BY fetched_at DESC, arrival) = 1
), stats AS (
    SELECT appid, [CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                         AND abs(TRY_CAST(text AS DOUBLE)) < 1e15 THEN TRY_CAST(text AS DOUBLE) END
                   FOR text IN [positive, negative, price]] AS numbers
    FROM upsert_stats_feed
), later AS (
    SELECT appid, name, coalesce(price_usd, numbers[3] / 100) AS price_usd,
           CAST(coalesce(trunc(numbers[1]), 0) + coalesce(trunc(numbers[2]), 0) AS BIGINT) AS total_reviews,
           CASE WHEN total_reviews >= 500 AND trunc(numbers[1]) / total_reviews >= 0.8 THEN 1
                WHEN total_reviews <> 0 THEN 0 END AS is_successful
    FROM details LEFT JOIN stats USING (appid)
    WHERE released
)
SELECT appid,
       CASE WHEN earlier.appid IS NULL THEN 'added' WHEN later.appid IS NULL THEN 'removed'
            WHEN (earlier.name, earlier.price_usd, earlier.total_reviews, earlier.is_successful) IS DISTINCT FROM
                 (later.name, later.price_usd, later.total_reviews, later.is_successful) THEN 'changed'
            ELSE 'same' END AS change,
       later.* EXCLUDE (appid), earlier.is_successful AS previous_label
FROM clean_catalog AS earlier FULL JOIN later USING (appid)

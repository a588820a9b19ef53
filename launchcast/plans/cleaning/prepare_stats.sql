-- Each game's current statistics record as typed columns.
-- uses: fetch_numbers, tag_votes
WITH ranges AS (
    SELECT *, [replace(run, ',', '') FOR run IN regexp_extract_all(owners, '[0-9,]+')] AS runs,
           length(runs[1]) BETWEEN 1 AND 18 AND length(runs[2]) BETWEEN 1 AND 18 AS is_range
    FROM current_stats
), dictionaries AS (
    SELECT appid, map_from_entries(list((tag, votes))) AS votes, count(*) AS n FROM tag_votes GROUP BY appid
)
SELECT appid, nullif(developer, '') AS developer, nullif(publisher, '') AS publisher,
       CAST(trunc(number['positive']) AS BIGINT) AS positive, CAST(trunc(number['negative']) AS BIGINT) AS negative,
       number['userscore'] AS userscore, CASE WHEN is_range THEN TRY_CAST(runs[1] AS BIGINT) END AS owners_min,
       CASE WHEN is_range THEN TRY_CAST(runs[2] AS BIGINT) END AS owners_max,
       coalesce((owners_min + owners_max) / 2, 0) AS owners_mid,
       number['average_forever'] AS average_forever, number['average_2weeks'] AS average_2weeks,
       number['median_forever'] AS median_forever, number['median_2weeks'] AS median_2weeks,
       number['price'] / 100 AS stats_price_usd, number['initialprice'] / 100 AS stats_initialprice_usd,
       CAST(trunc(number['ccu']) AS BIGINT) AS ccu, coalesce(votes, MAP {}) AS tag_dict, coalesce(n, 0) AS n_tags
FROM ranges JOIN fetch_numbers USING (fetch_id) LEFT JOIN dictionaries USING (appid)

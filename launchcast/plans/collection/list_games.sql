-- Each game's first listing on the pages that are one JSON object, unless its name there is blank.
WITH pages AS (
    SELECT DISTINCT page, fetch_id, CASE WHEN json_valid(body) THEN body END AS body
    FROM listing_pages
    WHERE status = 200
), listings AS (
    SELECT page, fetch_id, member.id AS position, TRY_CAST(member.key AS BIGINT) AS appid,
           CASE WHEN json_type(member.value, '$.name') IS NULL THEN ''
                WHEN json_type(member.value, '$.name') = 'VARCHAR' THEN member.value ->> 'name' END AS name
    FROM pages, json_each(body) AS member
    WHERE json_type(body) = 'OBJECT' AND member.type = 'OBJECT' AND regexp_full_match(member.key, '[0-9]{1,18}')
)
SELECT appid, name, page
FROM listings
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY page, fetch_id, position) = 1
    AND (name IS NULL OR NOT regexp_full_match(name, '[\s\p{Z}\x0B\x85]*'))

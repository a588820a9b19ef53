-- The names in each product's language list.
-- uses: current_details
WITH lists AS (
    SELECT appid, regexp_replace(coalesce(supported_languages, ''), '(<[^>]+>|[\s\p{Z}\x0B\x85])+', ' ', 'g') AS plain,
           regexp_replace(replace(plain, '*', ''), 'languages with full audio support', '', 'gi') AS names
    FROM current_details
)
SELECT appid, [trim(piece) FOR piece IN string_split(names, ',') IF trim(piece) <> ''] AS languages,
       len(languages) AS n_supported_languages
FROM lists

-- Each game's flags as one list per block.
-- uses: list_flags
SELECT appid, coalesce(list(flag ORDER BY rank) FILTER (block = 'genre'), []) AS genre_flags,
       coalesce(list(flag ORDER BY rank) FILTER (block = 'cat'), []) AS cat_flags,
       coalesce(list(flag ORDER BY rank) FILTER (block = 'tag'), []) AS tag_flags
FROM clean_catalog LEFT JOIN list_flags USING (appid)
GROUP BY appid

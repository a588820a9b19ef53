-- Whether each game's lists hold each vocabulary value.
-- uses: list_vocabularies
SELECT appid, block, rank, feature, CAST(coalesce(list_contains(held, value), false) AS INT) AS flag
FROM (SELECT appid, unnest(['genre', 'cat', 'tag']) AS block, unnest([genres, categories, store_user_tags]) AS held
      FROM clean_catalog)
JOIN list_vocabularies USING (block)

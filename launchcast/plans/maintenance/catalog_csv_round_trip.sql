-- The catalog's main columns unchanged, except that empty text is null and a null list or map is empty.
-- uses: clean_catalog
SELECT appid, nullif(name, '') AS name, is_free, price_usd, release_date,
       nullif(short_description, '') AS short_description, genres, categories, developers, publishers,
       coalesce(store_user_tags, []) AS store_user_tags, coalesce(reviews, []) AS reviews,
       coalesce(tag_dict, MAP {}) AS tag_dict, is_successful
FROM clean_catalog

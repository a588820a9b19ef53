-- Each game's latest scraped page, with the length of its description.
SELECT appid, description AS store_description, user_tags AS store_user_tags, n_screenshots AS n_screenshots_scraped,
       coalesce(length(description), 0) AS description_len_chars,
       coalesce(len(regexp_extract_all(description, '[^\s\p{Z}\x0B\x85]+')), 0) AS description_len_words
FROM store_pages
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY fetched_at DESC, fetch_id DESC) = 1

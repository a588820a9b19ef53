-- The 18 pre-release numbers of every game, with 0 for null.
-- uses: clean_catalog
SELECT appid, coalesce(CAST(COLUMNS(* EXCLUDE appid) AS DOUBLE), 0) AS "\0"
FROM (
    SELECT appid, price_usd, required_age, n_supported_languages, n_achievements, n_screenshots_api, n_movies, n_dlc,
           description_len_chars, description_len_words, n_tags, is_free, supports_windows, supports_mac,
           supports_linux, release_year, release_month, release_quarter, release_dow
    FROM clean_catalog
)

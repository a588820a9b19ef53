-- Pairwise correlations of the pre-release facts and the label.
-- uses: clean_catalog
WITH cells AS (
    FROM (
        SELECT appid, price_usd, n_supported_languages, n_achievements, n_screenshots_api, n_movies, n_dlc,
               description_len_words, n_tags, coalesce(is_successful, 0) AS is_successful
        FROM clean_catalog
    ) UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE appid)))
)
SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS n_games,
       nullif(corr(a.x, b.x), 'NaN') AS correlation
FROM cells AS a JOIN cells AS b USING (appid)
GROUP BY column_a, column_b

-- The catalog's size, label counts, years and prices.
-- uses: clean_catalog
SELECT count(*) AS n_games, count(*) FILTER (is_successful = 1) AS n_successful,
       count(*) FILTER (is_successful = 0) AS n_unsuccessful, count(*) FILTER (is_successful IS NULL) AS n_unlabelled,
       min(release_year) AS first_year, max(release_year) AS last_year, avg(price_usd) AS mean_price,
       median(price_usd) AS median_price
FROM clean_catalog

-- The one-row summary of the catalog.
-- uses: clean_catalog
SELECT count(*) AS n_games, avg(coalesce(is_successful, 0)) AS success_rate, min(release_year) AS first_year,
       max(release_year) AS last_year, avg(price_usd) AS mean_price, median(price_usd) AS median_price,
       median(positive_review_ratio) AS median_ratio, median(total_reviews) AS median_total_reviews
FROM clean_catalog

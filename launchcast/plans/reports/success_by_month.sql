-- The labelled games' outcomes per month of release.
-- uses: clean_catalog
SELECT release_month, strftime(release_date, '%b') AS month_name, count(*) AS n_games,
       avg(is_successful) AS success_rate, 100 * success_rate AS success_rate_pct,
       avg(positive_review_ratio) AS avg_positive_review_ratio, median(total_reviews) AS median_total_reviews
FROM clean_catalog
WHERE release_month IS NOT NULL AND is_successful IS NOT NULL
GROUP BY release_month, month_name

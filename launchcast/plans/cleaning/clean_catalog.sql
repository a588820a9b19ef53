-- One labelled row per released game, from the four feeds.
-- uses: flatten_details, prepare_stats, prepare_store_pages, recent_reviews, success_labels
SELECT d.* REPLACE (coalesce(price_usd, stats_price_usd) AS price_usd),
       s.* EXCLUDE (appid) REPLACE (coalesce(s.positive, 0) AS positive, coalesce(s.negative, 0) AS negative),
       p.* EXCLUDE (appid) REPLACE (coalesce(n_screenshots_scraped, 0) AS n_screenshots_scraped),
       reviews, coalesce(n_reviews_scraped, 0) AS n_reviews_scraped, coalesce(avg_review_len, 0) AS avg_review_len,
       coalesce(total_reviews, 0) AS total_reviews, positive_review_ratio, is_successful,
       release_year, release_month, release_quarter, release_dow
FROM flatten_details AS d
JOIN release_calendar USING (appid)
LEFT JOIN prepare_stats AS s USING (appid)
LEFT JOIN prepare_store_pages AS p USING (appid)
LEFT JOIN recent_reviews USING (appid)
LEFT JOIN success_labels USING (appid)
WHERE type = 'game' AND NOT coming_soon

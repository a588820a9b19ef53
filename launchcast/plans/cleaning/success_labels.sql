-- Review counts and the label of every game in the statistics feed.
-- uses: current_stats, fetch_numbers
WITH counts AS (
    SELECT appid, CAST(coalesce(trunc(number['positive']), 0) AS BIGINT) AS positive,
           CAST(coalesce(trunc(number['negative']), 0) AS BIGINT) AS negative
    FROM current_stats JOIN fetch_numbers USING (fetch_id)
)
SELECT *, positive + negative AS total_reviews,
       CASE WHEN total_reviews > 0 THEN positive / total_reviews END AS positive_review_ratio,
       CASE WHEN positive_review_ratio >= 0.8 AND total_reviews >= 500 THEN 1 WHEN total_reviews <> 0 THEN 0 END
           AS is_successful
FROM counts

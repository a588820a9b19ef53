-- The positive review ratio in 25 equal bins over each label's own range.
-- uses: clean_catalog
WITH ratios AS (
    SELECT is_successful, positive_review_ratio AS ratio FROM clean_catalog WHERE ratio IS NOT NULL
), spans AS (
    SELECT is_successful, CASE WHEN min(ratio) = max(ratio) THEN 0.5 ELSE 0 END AS margin,
           min(ratio) - margin AS low, max(ratio) + margin AS high
    FROM ratios
    GROUP BY is_successful
), bins AS (
    SELECT is_successful, CAST(n AS INT) AS bin, low + n * ((high - low) / 25) AS bin_low,
           CASE WHEN n = 24 THEN high ELSE low + (n + 1) * ((high - low) / 25) END AS bin_high
    FROM (SELECT *, unnest(range(25)) AS n FROM spans)
)
SELECT bins.*, count(ratio) AS n_games
FROM bins
LEFT JOIN ratios ON ratios.is_successful = bins.is_successful AND ratio >= bin_low AND (ratio < bin_high OR bin = 24)
GROUP BY ALL

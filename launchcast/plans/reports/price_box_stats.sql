-- Quartiles, whiskers and outliers of the prices up to 100 dollars, per label.
-- uses: clean_catalog
WITH prices AS (
    SELECT coalesce(is_successful, 0) AS is_successful, price_usd FROM clean_catalog WHERE price_usd <= 100
), quartiles AS (
    SELECT is_successful, quantile_cont(price_usd, 0.25) AS q1, median(price_usd) AS median,
           quantile_cont(price_usd, 0.75) AS q3
    FROM prices
    GROUP BY is_successful
), fenced AS (
    SELECT *, price_usd BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM prices JOIN quartiles USING (is_successful)
)
SELECT is_successful, count(*) AS n_games, q1, median, q3, least(min(price_usd) FILTER (inside), q1) AS whisker_low,
       greatest(max(price_usd) FILTER (inside), q3) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY is_successful, q1, median, q3

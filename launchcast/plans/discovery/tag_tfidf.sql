-- Unit-length TF-IDF weights over the 500 most frequent tags.
-- uses: clean_catalog
WITH counts AS (
    SELECT appid, replace(tag, ' ', '_') AS term, count(*) AS tf
    FROM (SELECT appid, unnest(store_user_tags) AS tag FROM clean_catalog)
    WHERE tag IS NOT NULL
    GROUP BY appid, term
), vocabulary AS (
    SELECT term, count(*) AS df FROM counts GROUP BY term ORDER BY sum(tf) DESC, term LIMIT 500
), weighted AS (
    SELECT *, tf * (ln((1 + (SELECT count(DISTINCT appid) FROM counts)) / (1 + df)) + 1) AS raw
    FROM counts JOIN vocabulary USING (term)
)
SELECT appid, term, tf, df, raw / sqrt(sum(raw * raw) OVER (PARTITION BY appid)) AS weight
FROM weighted

-- The twenty most common tags ranked by success rate.
-- uses: clean_catalog
WITH common AS (
    SELECT tag, count(*) AS n_games, avg(coalesce(is_successful, 0)) AS success_rate
    FROM (SELECT unnest(store_user_tags) AS tag, is_successful FROM clean_catalog)
    WHERE tag IS NOT NULL
    GROUP BY tag
    HAVING n_games >= 30
    ORDER BY n_games DESC, tag
    LIMIT 20
)
SELECT tag, CAST(row_number() OVER (ORDER BY success_rate DESC, tag) AS INT) AS rank, n_games, success_rate,
       (SELECT avg(coalesce(is_successful, 0)) FROM clean_catalog) AS overall_rate
FROM common

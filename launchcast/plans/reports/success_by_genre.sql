-- The twelve most common genres ranked by success rate.
-- uses: clean_catalog
WITH common AS (
    SELECT genre, count(*) AS n_games, avg(coalesce(is_successful, 0)) AS success_rate
    FROM (SELECT unnest(genres) AS genre, is_successful FROM clean_catalog)
    GROUP BY genre
    HAVING n_games >= 20
    ORDER BY n_games DESC, genre
    LIMIT 12
)
SELECT genre, CAST(row_number() OVER (ORDER BY success_rate DESC, genre) AS INT) AS rank, n_games, success_rate,
       (SELECT avg(coalesce(is_successful, 0)) FROM clean_catalog) AS overall_rate
FROM common

-- Games per label.
-- uses: clean_catalog
SELECT CASE is_successful WHEN 1 THEN 'successful' WHEN 0 THEN 'unsuccessful' ELSE 'unknown' END AS label,
       count(*) AS n_games, n_games / (SELECT count(*) FROM clean_catalog) AS share,
       nullif(count(is_successful), 0) / (SELECT count(is_successful) FROM clean_catalog) AS labelled_share
FROM clean_catalog
GROUP BY is_successful

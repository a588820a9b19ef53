-- Releases and success rate per year.
-- uses: clean_catalog
SELECT release_year, count(*) AS n_games, avg(coalesce(is_successful, 0)) AS success_rate
FROM clean_catalog
WHERE release_year BETWEEN 2015 AND 2025
GROUP BY release_year

-- The labelled games' success rate per band of supported languages.
-- uses: clean_catalog
SELECT bin, language_bin, count(is_successful) AS n_games, avg(is_successful) AS success_rate,
       100 * success_rate AS success_rate_pct
FROM (VALUES (1, '1', 1, 1), (2, '2-3', 2, 3), (3, '4-5', 4, 5), (4, '6-10', 6, 10), (5, '11-20', 11, 20),
             (6, '20+', 21, 100)) AS bands (bin, language_bin, fewest, most)
LEFT JOIN clean_catalog ON n_supported_languages BETWEEN fewest AND most
GROUP BY bin, language_bin

-- The first post-release keyword in each catalog column's and list feature's name.
-- uses: list_vocabularies
WITH candidates AS (
    SELECT 'catalog' AS origin, column_name
    FROM (SELECT count(COLUMNS(* EXCLUDE appid)) FROM clean_catalog) UNPIVOT (n FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'vocabulary', feature FROM list_vocabularies
), matched AS (
    SELECT *, [word FOR word IN ['positive', 'negative', 'userscore', 'owners', 'average', 'median', 'ccu',
                                 'recommendations', 'metacritic', 'review', 'is_successful']
               IF contains(lower(column_name), word)][1] AS keyword
    FROM candidates
)
SELECT origin, column_name, keyword IS NOT NULL AS dropped, keyword
FROM matched

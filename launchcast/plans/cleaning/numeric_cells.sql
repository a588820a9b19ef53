-- Every numeric text field of every fetch, with its number if it is one.
WITH cells AS (
    FROM (
        SELECT DISTINCT fetch_id, required_age, achievements.total AS "achievements.total",
               metacritic.score AS "metacritic.score", recommendations.total AS "recommendations.total"
        FROM game_details
    ) UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE fetch_id)))
    UNION ALL
    FROM (
        SELECT DISTINCT fetch_id, positive, negative, userscore, average_forever, average_2weeks, median_forever,
               median_2weeks, price, initialprice, ccu
        FROM game_stats
    ) UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE fetch_id)))
)
SELECT *, CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND abs(TRY_CAST(text AS DOUBLE)) < 1e15 THEN TRY_CAST(text AS DOUBLE) END AS number
FROM cells

-- The feature values that each scenario sets.
WITH inputs AS (
    SELECT scenario_id, CASE WHEN isfinite(price_usd) THEN price_usd END AS price_usd, n_supported_languages,
           n_achievements, CASE WHEN release_month BETWEEN 1 AND 12 THEN release_month END AS release_month,
           supports_windows, supports_mac, supports_linux,
           coalesce(play_mode IN ('Single-player', 'Mixed'), false) AS cat_single_player,
           coalesce(play_mode IN ('Multi-player', 'Mixed'), false) AS cat_multi_player,
           coalesce(play_mode = 'Co-op', false) AS cat_co_op
    FROM scenarios
), derived AS (
    SELECT *, price_usd = 0 AS is_free, (release_month + 2) // 3 AS release_quarter,
           cat_single_player AS tag_singleplayer, cat_multi_player AS tag_multiplayer, cat_co_op AS tag_co_op
    FROM inputs
), choices AS (
    SELECT scenario_id, 'genre_' AS prefix, list_append(secondary_genres, primary_genre) AS chosen,
           unnest(['Action', 'Adventure', 'Indie', 'RPG', 'Strategy', 'Simulation', 'Free To Play', 'Casual',
                   'Massively Multiplayer', 'Sports', 'Early Access', 'Racing']) AS choice
    FROM scenarios
    UNION ALL
    SELECT scenario_id, 'tag_', tags,
           unnest(['Story Rich', 'Atmospheric', 'Open World', 'Survival', 'Sandbox', 'Difficult', 'First Person',
                   'Shooter', 'Funny', 'Sci-Fi', 'Fantasy', 'Exploration'])
    FROM scenarios
)
FROM (SELECT scenario_id, CAST(COLUMNS(* EXCLUDE scenario_id) AS DOUBLE) AS "\0" FROM derived)
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE scenario_id)))
UNION ALL
SELECT scenario_id, prefix || translate(lower(choice), ' -', '__'), if(list_contains(chosen, choice), 1, 0)
FROM choices

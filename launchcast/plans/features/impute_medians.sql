-- Eight numbers of every game, with the labelled games' medians in place of null.
-- uses: clean_catalog
WITH games AS (
    SELECT appid, is_successful, price_usd, description_len_chars, description_len_words, n_tags, release_year,
           release_month, release_quarter, release_dow
    FROM clean_catalog
), filled AS (
    SELECT appid,
           coalesce(COLUMNS(* EXCLUDE (appid, is_successful)),
                    median(COLUMNS(* EXCLUDE (appid, is_successful))) FILTER (is_successful IS NOT NULL) OVER ())
               AS "\0",
           list_count(list_value(*COLUMNS(* EXCLUDE (appid, is_successful)))) AS n_given
    FROM games
)
SELECT * EXCLUDE n_given,
       CAST(list_count(list_value(*COLUMNS(* EXCLUDE (appid, n_given)))) - n_given AS INT) AS n_filled
FROM filled

-- The base features on the scale of the labelled games.
-- uses: base_features
SELECT appid,
       (COLUMNS(* EXCLUDE (appid, known)) - avg(COLUMNS(* EXCLUDE (appid, known))) FILTER (known) OVER ())
           / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (appid, known))) FILTER (known) OVER (), 0), 1) AS "\0"
FROM (FROM base_features JOIN (SELECT appid, is_successful IS NOT NULL AS known FROM clean_catalog) USING (appid))

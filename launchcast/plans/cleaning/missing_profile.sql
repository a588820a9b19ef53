-- The ten catalog columns with the most nulls.
-- uses: clean_catalog
WITH counts AS (
    FROM (SELECT count(*) AS n_rows, count(*) - count(COLUMNS(*)) AS "\0" FROM clean_catalog)
    UNPIVOT (n_missing FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
)
SELECT column_name, CAST(row_number() OVER (ORDER BY n_missing DESC, column_name) AS INT) AS rank, n_missing,
       round_even(1000 * n_missing / n_rows, 0) / 10 AS missing_pct
FROM counts
WHERE n_rows > 0
QUALIFY rank <= 10

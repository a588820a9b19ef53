-- Weights under which both labels count equally.
-- uses: clean_catalog
SELECT appid, is_successful,
       count(*) OVER () / (count(DISTINCT is_successful) OVER () * count(*) OVER (PARTITION BY is_successful)) AS weight
FROM clean_catalog
WHERE is_successful IS NOT NULL

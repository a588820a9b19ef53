-- The headline figures of the modelling data.
-- uses: leakage_audit
SELECT count(is_successful) AS n_games, count(*) FILTER (is_successful = 1) AS n_successful,
       avg(is_successful) AS base_rate,
       CAST(18 + (SELECT count(*) FROM leakage_audit WHERE origin = 'vocabulary' AND NOT dropped) AS INT) AS n_features
FROM clean_catalog

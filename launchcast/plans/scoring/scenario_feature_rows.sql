-- Each scenario's values laid over the defaults, in feature order.
-- uses: encode_scenarios, feature_defaults
WITH slots AS (
    SELECT scenario_id, n_set, unnest((SELECT list(feature_defaults) FROM feature_defaults), recursive := true)
    FROM (SELECT scenario_id, count(*) AS n_set FROM encode_scenarios GROUP BY scenario_id)
)
SELECT scenario_id, list(coalesce(value, default_value) ORDER BY position) AS features,
       CAST(count(value) AS INT) AS n_overridden, CAST(n_set - count(value) AS INT) AS n_ignored
FROM slots LEFT JOIN encode_scenarios USING (scenario_id, feature)
GROUP BY scenario_id, n_set

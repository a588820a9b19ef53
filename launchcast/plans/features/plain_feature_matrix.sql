-- The labelled games' base features and list flags in long form.
-- uses: base_features, list_flags, leakage_audit
WITH cells AS (
    SELECT appid, 0 AS block, unnest(range(18)) AS rank, unnest(json_keys(to_json(base_features))[2:]) AS feature,
           unnest(list_value(*COLUMNS(* EXCLUDE appid))) AS value
    FROM base_features
    UNION ALL
    SELECT appid, list_position(['genre', 'cat', 'tag'], block), rank, feature, flag
    FROM list_flags
    WHERE feature NOT IN (SELECT column_name FROM leakage_audit WHERE dropped)
)
SELECT appid, feature, CAST(dense_rank() OVER (ORDER BY block, rank) - 1 AS INT) AS position, value, is_successful
FROM cells JOIN clean_catalog USING (appid)
WHERE is_successful IS NOT NULL

-- Pairwise correlations of the post-release outcomes and the label.
-- uses: clean_catalog
WITH outcomes AS (
    FROM (
        SELECT appid, owners_mid AS log_owners_mid, total_reviews AS log_total_reviews, ccu AS log_ccu,
               recommendations_total AS log_recommendations_total, positive_review_ratio,
               coalesce(is_successful, 0) AS is_successful
        FROM clean_catalog
    ) UNPIVOT INCLUDE NULLS (raw FOR name IN (COLUMNS(* EXCLUDE appid)))
), cells AS (
    SELECT appid, name, CASE WHEN NOT starts_with(name, 'log_') THEN raw WHEN raw > -1 THEN ln(1 + raw) END AS x
    FROM outcomes
)
SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS n_games,
       nullif(corr(a.x, b.x), 'NaN') AS correlation
FROM cells AS a JOIN cells AS b USING (appid)
GROUP BY column_a, column_b

-- Each model's best candidate and validation metrics, where only a probability above 0.5 predicts 1.
-- uses: cv_leaderboard, ranking_metrics
WITH calls AS (
    SELECT model, count(*) FILTER (y_true = 1 AND probability > 0.5) AS hits,
           avg(CAST((probability > 0.5) = (y_true = 1) AS INT)) AS validation_accuracy,
           hits / greatest(count(*) FILTER (probability > 0.5), 1) AS validation_precision,
           hits / greatest(count(*) FILTER (y_true = 1), 1) AS validation_recall,
           coalesce(2 * validation_precision * validation_recall
                    / nullif(validation_precision + validation_recall, 0), 0) AS validation_f1
    FROM holdout_scores
    WHERE split = 'validation'
    GROUP BY model
)
SELECT model, mean_cv_auc AS best_cv_auc, params AS best_params, roc_auc AS validation_auc,
       calls.* EXCLUDE (model, hits),
       row_number() OVER (ORDER BY round(roc_auc, 9) DESC NULLS LAST, model) = 1 AS is_final
FROM calls
JOIN (FROM ranking_metrics WHERE split = 'validation') USING (model)
LEFT JOIN (FROM cv_leaderboard WHERE rank = 1) USING (model)

-- The test metrics in long form.
-- uses: ranking_metrics, threshold_metrics
SELECT model, metric, score, printf('%.3f', round(score, 3)) AS score_text
FROM (
    SELECT model, roc_auc, pr_auc, "precision", recall, f1
    FROM ranking_metrics JOIN threshold_metrics USING (model, split)
    WHERE split = 'test'
) UNPIVOT INCLUDE NULLS (score FOR metric IN (COLUMNS(* EXCLUDE model)))

-- ROC-AUC as the share of pairs in the right order, and average precision.
-- uses: threshold_steps
SELECT model, split, n_positive, n_negative,
       sum(positives * (n_negative - false_positive + negatives / 2)) / nullif(n_positive * n_negative, 0) AS roc_auc,
       sum(positives * true_positive / (true_positive + false_positive)) / nullif(n_positive, 0) AS pr_auc
FROM threshold_steps
GROUP BY model, split, n_positive, n_negative

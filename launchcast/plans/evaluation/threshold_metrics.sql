-- Right and wrong calls at the threshold 0.5.
-- uses: holdout_scores
SELECT model, split, count(*) AS n_games,
       count(*) FILTER (y_true = 0 AND probability < 0.5) AS true_negative,
       count(*) FILTER (y_true = 0 AND probability >= 0.5) AS false_positive,
       count(*) FILTER (y_true = 1 AND probability < 0.5) AS false_negative,
       count(*) FILTER (y_true = 1 AND probability >= 0.5) AS true_positive,
       (true_negative + true_positive) / n_games AS accuracy,
       true_positive / greatest(true_positive + false_positive, 1) AS "precision",
       true_positive / greatest(true_positive + false_negative, 1) AS recall,
       coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
FROM holdout_scores
GROUP BY model, split

-- Candidates ranked by their mean fold ROC-AUC, which is taken here from the positives' mean ranks.
WITH scores AS (
    SELECT DISTINCT *
    FROM score_log
    WHERE split = 'cv' AND fold IS NOT NULL AND y_true IN (0, 1)
      AND isfinite(probability) AND probability BETWEEN 0 AND 1
), ranked AS (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
    FROM scores
    WINDOW ascending AS (PARTITION BY model, candidate, fold ORDER BY probability)
), folds AS (
    SELECT model, candidate, (avg(mid_rank) FILTER (y_true = 1) - (sum(y_true) + 1) / 2) / sum(1 - y_true) AS auc
    FROM ranked
    GROUP BY model, candidate, fold
    HAVING count(DISTINCT y_true) = 2
)
SELECT model, candidate, params, CAST(count(*) AS INT) AS n_folds, avg(auc) AS mean_cv_auc,
       stddev_pop(auc) AS std_cv_auc,
       CAST(row_number() OVER (PARTITION BY model ORDER BY round(mean_cv_auc, 9) DESC, candidate) AS INT) AS rank
FROM folds
JOIN (SELECT model, candidate, arg_min(params, score_id) AS params FROM scores GROUP BY ALL) USING (model, candidate)
GROUP BY model, candidate, params

-- The games at, and at or above, each distinct probability.
-- uses: holdout_scores
SELECT model, split, probability AS threshold, row_number() OVER descending AS point,
       count(*) FILTER (y_true = 1) AS positives, count(*) FILTER (y_true = 0) AS negatives,
       CAST(sum(positives) OVER descending AS BIGINT) AS true_positive,
       CAST(sum(negatives) OVER descending AS BIGINT) AS false_positive,
       CAST(sum(positives) OVER whole AS BIGINT) AS n_positive, CAST(sum(negatives) OVER whole AS BIGINT) AS n_negative
FROM holdout_scores
GROUP BY model, split, probability
WINDOW whole AS (PARTITION BY model, split), descending AS (PARTITION BY model, split ORDER BY probability DESC)

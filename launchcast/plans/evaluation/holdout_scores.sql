-- Each model's latest score of each held-out game, if it is usable.
SELECT model, split, y_true, probability
FROM score_log
WHERE split IN ('validation', 'test')
QUALIFY row_number() OVER (PARTITION BY model, split, appid ORDER BY scored_at DESC, score_id DESC) = 1
    AND y_true IN (0, 1) AND isfinite(probability) AND probability BETWEEN 0 AND 1

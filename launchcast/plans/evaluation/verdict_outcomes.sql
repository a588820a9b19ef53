-- How the test games under each verdict fared.
-- uses: holdout_scores
SELECT model,
       CASE WHEN probability >= 0.8 THEN 'greenlight' WHEN probability >= 0.65 THEN 'review' ELSE 'reconsider' END
           AS verdict,
       count(*) AS n_games, avg(y_true) AS success_rate, avg(probability) AS mean_probability,
       (mean_probability - 0.7337) * 100 AS mean_lift_points
FROM holdout_scores
WHERE split = 'test'
GROUP BY model, verdict

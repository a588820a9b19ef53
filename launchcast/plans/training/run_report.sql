-- The settings, sizes and class balance of a run on the plain features.
-- uses: modelling_overview, stratified_split
FROM (
    SELECT 42 AS random_state, 0.6 AS train_size, 0.2 AS validation_size, 0.2 AS test_size, 5 AS n_splits_cv,
           count(*) AS n_games, (SELECT n_features FROM modelling_overview) AS n_features,
           count(*) FILTER (is_successful = 0) AS n_class_0, count(*) FILTER (is_successful = 1) AS n_class_1,
           avg(is_successful) AS success_share, count(*) FILTER (split = 'train') AS train_games,
           count(*) FILTER (split = 'validation') AS validation_games, count(*) FILTER (split = 'test') AS test_games,
           avg(is_successful) FILTER (split = 'train') AS train_success_share,
           avg(is_successful) FILTER (split = 'validation') AS validation_success_share,
           avg(is_successful) FILTER (split = 'test') AS test_success_share
    FROM stratified_split
) UNPIVOT INCLUDE NULLS (value FOR setting IN (COLUMNS(*)))

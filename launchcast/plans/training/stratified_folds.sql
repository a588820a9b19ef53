-- Splits and folds by each game's place in its label's hash order.
-- Label 0's share of a held-out size is rounded half up.
-- uses: clean_catalog
WITH queues AS (
    SELECT appid, is_successful, row_number() OVER (PARTITION BY is_successful ORDER BY md5('42:' || appid)) AS place,
           count(*) OVER () AS n, count(*) FILTER (is_successful = 0) OVER () AS n_0
    FROM clean_catalog
    WHERE is_successful IS NOT NULL
), after_test AS (
    SELECT *, n - (n + 4) // 5 AS rest, n_0 - (2 * n_0 * (n - rest) + n) // (2 * n) AS rest_0 FROM queues
), after_validation AS (
    SELECT *, rest - (rest + 3) // 4 AS train,
           rest_0 - (2 * rest_0 * (rest - train) + rest) // greatest(2 * rest, 1) AS train_0
    FROM after_test
)
SELECT appid, is_successful,
       CASE WHEN place <= if(is_successful = 0, train_0, train - train_0) THEN 'train'
            WHEN place <= if(is_successful = 0, rest_0, rest - rest_0) THEN 'validation' ELSE 'test' END AS split,
       CASE WHEN split = 'train' THEN CAST((is_successful * train_0 + place - 1) % 5 AS INT) END AS fold
FROM after_validation

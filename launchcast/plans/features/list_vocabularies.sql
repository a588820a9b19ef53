-- The most common values of each list column. Names are handed out rank by rank, so that none is taken twice.
-- uses: clean_catalog
WITH RECURSIVE ranked AS (
    SELECT block, CAST(row_number() OVER (PARTITION BY block ORDER BY count(*) DESC, value) AS INT) AS rank, value,
           count(*) AS n_occurrences,
           block || '_' || regexp_replace(regexp_replace(lower(value), '[ /-]', '_', 'g'), '[.,]', '', 'g') AS name
    FROM (
        SELECT 'genre' AS block, 12 AS size, unnest(genres) AS value FROM clean_catalog
        UNION ALL SELECT 'cat', 15, unnest(categories) FROM clean_catalog
        UNION ALL SELECT 'tag', 30, unnest(store_user_tags) FROM clean_catalog
    )
    WHERE value IS NOT NULL
    GROUP BY block, size, value
    QUALIFY rank <= size
), naming AS (
    SELECT block, rank, [name] AS taken FROM ranked WHERE rank = 1
    UNION ALL
    SELECT ranked.block, ranked.rank,
           list_append(taken, [free FOR free IN [name] || [name || '_' || n FOR n IN range(2, 32)]
                               IF NOT list_contains(taken, free)][1])
    FROM naming JOIN ranked ON ranked.block = naming.block AND ranked.rank = naming.rank + 1
)
SELECT block, rank, value, n_occurrences, taken[-1] AS feature
FROM ranked JOIN naming USING (block, rank)

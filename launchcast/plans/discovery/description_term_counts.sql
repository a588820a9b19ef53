-- Word counts of the tagged games' short descriptions. U+0130 is lower-cased by hand, to 'i' and a combining dot.
-- uses: clean_catalog
WITH words AS (
    SELECT appid,
           unnest(regexp_extract_all(lower(replace(short_description, chr(304), 'i' || chr(775))), '[a-z]+')) AS term
    FROM clean_catalog
    WHERE list_count(store_user_tags) > 0
), vocabulary AS (
    SELECT term
    FROM words
    WHERE length(term) > 1 AND term NOT IN (SELECT word FROM stop_words)
    GROUP BY term
    ORDER BY count(*) DESC, term
    LIMIT 1000
)
SELECT appid, term, count(*) AS n_occurrences
FROM words SEMI JOIN vocabulary USING (term)
GROUP BY appid, term

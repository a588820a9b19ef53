-- The last value of each key in a game's dictionary of tags. Of the escapes, only quotes and backslashes are stated.
-- uses: current_stats
WITH dictionaries AS (
    SELECT appid, tags,
           $$('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")\s*:\s*$$
               || $$([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|'[+-]?\d+'|"[+-]?\d+")$$ AS pair
    FROM current_stats
), pairs AS (
    SELECT appid, unnest(regexp_extract_all(tags, pair, 1)) AS quoted,
           unnest(regexp_extract_all(tags, pair, 2)) AS text,
           generate_subscripts(regexp_extract_all(tags, pair), 1) AS position
    FROM dictionaries
    WHERE regexp_full_match(tags, '\s*\{\s*' || pair || '(\s*,\s*' || pair || ')*\s*,?\s*\}\s*')
)
SELECT appid, regexp_replace(quoted[2:-2], $$\\(['"\\])$$, '\1', 'g') AS tag,
       TRY_CAST(trunc(TRY_CAST(trim(arg_max(text, position), $$'"$$) AS DECIMAL(38, 18))) AS BIGINT) AS votes
FROM pairs
GROUP BY appid, tag

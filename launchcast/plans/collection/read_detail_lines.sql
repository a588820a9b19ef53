-- What became of each line of the details file.
WITH trimmed AS (
    SELECT line_no, regexp_replace(coalesce(line, ''), '^[\s\p{Z}\x0B\x85]+|[\s\p{Z}\x0B\x85]+$', '', 'g') AS text,
           CASE WHEN json_valid(text) AND starts_with(text, '{') THEN text END AS record
    FROM detail_lines
), identified AS (
    SELECT *, [CASE WHEN json_type(id) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(id AS BIGINT) END
               FOR id IN json_extract(record, ['$.appid', '$.store_appid'])] AS ids,
           coalesce(nullif(ids[1], 0), ids[2]) AS appid
    FROM trimmed
), kept AS (
    SELECT line_no,
           CASE WHEN json_type(record, '$.name') = 'VARCHAR' THEN record ->> 'name' END AS name,
           CASE WHEN json_type(record, '$.type') = 'VARCHAR' THEN record ->> 'type' END AS type,
           CASE WHEN json_extract(record, '$.is_free') = 'true' THEN 0
                WHEN json_type(record, '$.price_overview.initial') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(record ->> '$.price_overview.initial' AS DOUBLE) / 100 END AS price_usd,
           [CASE WHEN json_type(genre, '$.description') = 'VARCHAR' THEN genre ->> 'description' ELSE '' END
            FOR genre IN json_extract(record, '$.genres[*]') IF json_type(genre) = 'OBJECT'] AS genres,
           len(json_extract(record, '$.screenshots[*]')) AS n_screenshots_api
    FROM identified
    WHERE appid IS NOT NULL
)
SELECT line_no,
       CASE WHEN text = '' THEN 'blank' WHEN record IS NULL THEN 'malformed' WHEN appid IS NULL THEN 'no_id'
            ELSE 'kept' END AS outcome,
       appid, kept.* EXCLUDE (line_no)
FROM identified LEFT JOIN kept USING (line_no)

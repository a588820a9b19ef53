-- Each product's long description without markup.
-- uses: current_details
SELECT appid,
       trim(regexp_replace(coalesce(detailed_description, ''), '(<[^>]+>|[\s\p{Z}\x0B\x85])+', ' ', 'g')) AS plain_text,
       length(plain_text) AS n_chars,
       CASE WHEN n_chars = 0 THEN 0 ELSE len(string_split(plain_text, ' ')) END AS n_words
FROM current_details

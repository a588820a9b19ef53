-- Each product's release date and its calendar parts.
-- uses: current_details
WITH parsed AS (
    SELECT appid, release_date.date AS release_text, trim(release_text, ' ') AS text,
           CAST(try_strptime(text, ['%b %d, %Y', '%B %d, %Y', '%d %b, %Y', '%d %B, %Y', '%b %Y', '%B %Y', '%Y-%m-%d',
                                    '%Y']) AS DATE) AS day
    FROM current_details
)
SELECT appid, release_text,
       CASE WHEN regexp_full_match(text, '(?i)([a-z]+ \d\d?, |\d\d? [a-z]+, |[a-z]+ )?\d{4}|\d{4}-\d\d-\d\d')
             AND year(day) BETWEEN 1678 AND 2261 THEN day END AS release_date,
       CAST(year(release_date) AS INT) AS release_year, CAST(month(release_date) AS INT) AS release_month,
       CAST(quarter(release_date) AS INT) AS release_quarter, CAST(isodow(release_date) - 1 AS INT) AS release_dow
FROM parsed

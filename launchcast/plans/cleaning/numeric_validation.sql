-- Missing, readable and unreadable values per numeric text field.
-- uses: numeric_cells
SELECT field, count(*) FILTER (coalesce(text, '') = '') AS n_missing, count(number) AS n_valid,
       count(*) FILTER (text <> '' AND number IS NULL) AS n_invalid, min(number) AS min_value, max(number) AS max_value
FROM numeric_cells
GROUP BY field

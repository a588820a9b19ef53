-- The numbers of each fetch, by field.
-- uses: numeric_cells
SELECT fetch_id, map_from_entries(list((field, number))) AS number
FROM numeric_cells
GROUP BY fetch_id

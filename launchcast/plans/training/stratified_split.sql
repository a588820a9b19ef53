-- The split of each labelled game.
-- uses: stratified_folds
SELECT appid, is_successful, split
FROM stratified_folds

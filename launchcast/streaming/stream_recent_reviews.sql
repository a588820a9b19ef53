-- Once all reviews are in, the maintained lists are those of the batch query.
-- uses: recent_reviews
FROM recent_reviews

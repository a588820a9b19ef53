-- Once all responses are in, the maintained table is what unwrapping them all at once gives.
-- uses: unwrap_details
FROM unwrap_details

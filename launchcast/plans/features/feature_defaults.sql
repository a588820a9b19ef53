-- The median of each plain feature.
-- uses: plain_feature_matrix
SELECT feature, position, median(value) AS default_value
FROM plain_feature_matrix
GROUP BY feature, position

-- uses: content_features
-- Content vectors scaled to length 1.
SELECT movie_id, feature, value / sqrt(sum(value * value) OVER (PARTITION BY movie_id)) AS value
FROM content_features

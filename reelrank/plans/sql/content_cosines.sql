-- uses: unit_content
-- The content cosine of every two different movies that share a feature.
SELECT a.movie_id, b.movie_id AS similar_movie_id, sum(a.value * b.value) AS similarity
FROM unit_content a JOIN unit_content b ON a.feature = b.feature AND a.movie_id <> b.movie_id
GROUP BY ALL

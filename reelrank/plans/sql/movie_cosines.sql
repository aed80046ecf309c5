-- uses: train_ratings
-- The cosine of every two movies that share a rater, in both directions and with itself.
WITH unit AS (
    SELECT user_id, movie_id, rating / sqrt(sum(rating * rating) OVER (PARTITION BY movie_id)) AS value
    FROM train_ratings WHERE rating <> 0
)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS common_users, sum(a.value * b.value) AS similarity
FROM unit a JOIN unit b USING (user_id)
GROUP BY ALL

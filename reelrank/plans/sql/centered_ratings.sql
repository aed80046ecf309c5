-- uses: train_ratings
-- Non-zero train ratings less their user's mean.
SELECT user_id, movie_id, avg(rating) OVER (PARTITION BY user_id) AS user_mean, rating - user_mean AS centered
FROM train_ratings WHERE rating <> 0

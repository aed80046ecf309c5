-- uses: usable_ratings
-- The filled cells of the rating matrix.
SELECT user_id, movie_id, avg(rating) AS rating, count(*) AS rating_count FROM usable_ratings GROUP BY user_id, movie_id

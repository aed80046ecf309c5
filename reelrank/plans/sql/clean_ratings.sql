-- uses: usable_ratings
-- Each user's latest rating of each movie.
SELECT user_id, movie_id, rating, rated_at
FROM usable_ratings
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS FIRST, rating DESC) = 1

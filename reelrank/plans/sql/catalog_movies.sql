-- uses: clean_movies, usable_ratings
-- The clean movies that have a rating.
SELECT * FROM clean_movies WHERE movie_id IN (SELECT movie_id FROM usable_ratings)

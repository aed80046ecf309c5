-- uses: movie_cosines
-- Each pair of movies once.
SELECT * FROM movie_cosines WHERE movie_a < movie_b

-- uses: recommend_cold_start, catalog_movies
-- The stream ends where the batch job does.
SELECT profile_id, rank, movie_id, title, score FROM recommend_cold_start JOIN catalog_movies USING (movie_id)

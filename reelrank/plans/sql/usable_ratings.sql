-- Ratings with both ids and a finite value; repeats stay.
SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)

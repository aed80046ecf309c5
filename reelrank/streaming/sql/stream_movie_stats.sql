-- uses: clean_ratings
-- Figures per movie over the winning ratings.
SELECT movie_id, count(*) AS rating_count, avg(rating) AS rating_mean, count(*) FILTER (rating >= 4) AS high_count
FROM clean_ratings GROUP BY movie_id

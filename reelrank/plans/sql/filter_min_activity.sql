-- uses: clean_ratings
-- Users with five ratings, then movies with five ratings.
SELECT *
FROM (SELECT * FROM clean_ratings QUALIFY count(*) OVER (PARTITION BY user_id) >= 5)
QUALIFY count(*) OVER (PARTITION BY movie_id) >= 5

-- uses: clean_ratings
-- The 1,000 most active users on the 3,000 movies they rate most.
WITH by_users AS (
    SELECT * FROM clean_ratings
    WHERE user_id IN (SELECT user_id FROM clean_ratings GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1000)
)
SELECT * FROM by_users
WHERE movie_id IN (SELECT movie_id FROM by_users GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 3000)

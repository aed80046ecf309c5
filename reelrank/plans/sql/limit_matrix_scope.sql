-- uses: clean_ratings
-- The most active users and movies within 5,000,000 cells.
WITH sides AS (SELECT count(DISTINCT user_id) AS u, count(DISTINCT movie_id) AS m FROM clean_ratings),
limits AS (
    SELECT if(u * m <= 5000000, u, least(u, 2236)) AS max_users,
           if(u * m <= 5000000, m, 5000000 // least(u, 2236)) AS max_movies
    FROM sides
),
users AS (SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, user_id) AS place FROM clean_ratings GROUP BY 1),
by_users AS (
    SELECT * FROM clean_ratings
    WHERE user_id IN (SELECT user_id FROM users WHERE place <= (SELECT max_users FROM limits))
),
rated AS (SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS place FROM by_users GROUP BY 1)
SELECT * FROM by_users
WHERE movie_id IN (SELECT movie_id FROM rated WHERE place <= (SELECT max_movies FROM limits))

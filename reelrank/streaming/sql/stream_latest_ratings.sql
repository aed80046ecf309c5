-- uses: usable_updates
-- Each pair's winning update and its number of deliveries.
SELECT user_id, movie_id, rating, rated_at, count(*) OVER (PARTITION BY user_id, movie_id) AS deliveries
FROM usable_updates
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS FIRST, rating DESC) = 1

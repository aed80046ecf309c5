-- uses: usable_updates
-- Distinct timely ratings per hour.
SELECT floor(rated_at / 3600)::BIGINT * 3600 AS hour_start, count(*) AS rating_count, avg(rating) AS rating_mean,
       avg((rating >= 4)::INTEGER) AS high_share
FROM (
    SELECT DISTINCT user_id, movie_id, rating, rated_at
    FROM usable_updates WHERE abs(floor(epoch(received_at)) - rated_at) <= 86400
)
GROUP BY 1

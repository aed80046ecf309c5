-- uses: train_ratings
-- Thirds of the users by their number of train ratings.
SELECT user_id,
       CASE WHEN 3 * i < n THEN 'low_activity' WHEN 3 * i < 2 * n THEN 'medium_activity' ELSE 'high_activity' END
           AS activity_segment,
       train_rating_count
FROM (
    SELECT user_id, count(*) AS train_rating_count, row_number() OVER (ORDER BY count(*), user_id) - 1 AS i,
           count(*) OVER () AS n
    FROM train_ratings GROUP BY user_id
)

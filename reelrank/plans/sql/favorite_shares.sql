-- uses: train_ratings
-- The share that each liked movie (or each of the three best) has in its user's profile.
SELECT user_id, movie_id, rating / nullif(sum(rating) OVER (PARTITION BY user_id), 0) AS share
FROM (
    SELECT * FROM train_ratings
    QUALIFY rating >= 3.5 OR (
        max(rating) OVER (PARTITION BY user_id) < 3.5
        AND row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) <= 3
    )
)
QUALIFY share IS NOT NULL

-- uses: score_grid, movie_cosines, train_ratings
-- Scaled scores from the similarity to liked movies.
WITH liked AS (SELECT * FROM train_ratings WHERE rating >= 3.5),
means AS (
    SELECT user_id, movie_b AS movie_id, sum(similarity * rating) / (sum(abs(similarity)) + 1e-9) AS mean
    FROM liked JOIN movie_cosines ON movie_a = liked.movie_id GROUP BY user_id, movie_b
),
raw_scores AS (
    SELECT user_id, movie_id, seen,
           if(user_id IN (SELECT user_id FROM liked), coalesce(mean, 0), weighted_rating) AS raw
    FROM score_grid LEFT JOIN means USING (user_id, movie_id)
)
SELECT * EXCLUDE (raw),
       coalesce((raw - min(raw) OVER series) / nullif(max(raw) OVER series - min(raw) OVER series, 0), 0) AS score
FROM raw_scores
WINDOW series AS (PARTITION BY user_id)

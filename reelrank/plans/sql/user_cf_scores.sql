-- uses: score_grid, user_neighbors, train_ratings
-- Scaled scores from the ratings of neighbors.
WITH totals AS (SELECT user_id, sum(similarity) AS total FROM user_neighbors GROUP BY user_id),
votes AS (
    SELECT n.user_id, movie_id, sum(similarity * rating) AS vote
    FROM user_neighbors n JOIN train_ratings t ON t.user_id = n.neighbor_id GROUP BY ALL
),
raw_scores AS (
    SELECT user_id, movie_id, seen,
           if(total IS NULL, weighted_rating, coalesce(vote, 0) / (total + 1e-9)) AS raw
    FROM score_grid LEFT JOIN totals USING (user_id) LEFT JOIN votes USING (user_id, movie_id)
)
SELECT * EXCLUDE (raw),
       coalesce((raw - min(raw) OVER series) / nullif(max(raw) OVER series - min(raw) OVER series, 0), 0) AS score
FROM raw_scores
WINDOW series AS (PARTITION BY user_id)

-- uses: score_grid
-- Scaled popularity scores.
WITH raw_scores AS (
    SELECT user_id, movie_id, seen,
           weighted_rating AS raw
    FROM score_grid
)
SELECT * EXCLUDE (raw),
       coalesce((raw - min(raw) OVER series) / nullif(max(raw) OVER series - min(raw) OVER series, 0), 0) AS score
FROM raw_scores
WINDOW series AS (PARTITION BY user_id)

-- uses: train_ratings, catalog_movies
-- Scaled top tens of unseen movies per outside scorer and user.
WITH raw_scores AS (
    SELECT scorer, user_id, movie_id, max(if(isfinite(score), score, 0)) AS raw
    FROM outside_scores WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY ALL
),
scaled AS (
    SELECT *,
           coalesce((raw - min(raw) OVER series) / nullif(max(raw) OVER series - min(raw) OVER series, 0), 0) AS score
    FROM raw_scores WINDOW series AS (PARTITION BY scorer, user_id)
)
SELECT scorer, user_id,
       row_number() OVER (PARTITION BY scorer, user_id ORDER BY round(score, 9) DESC, movie_id)::INTEGER AS rank,
       movie_id, title, genres, score
FROM scaled ANTI JOIN train_ratings USING (user_id, movie_id) LEFT JOIN catalog_movies USING (movie_id)
QUALIFY rank <= 10

-- uses: hybrid_parts
-- Scaled scores of the default blend.
WITH raw_scores AS (
    SELECT user_id, movie_id, seen, cf_score, content_score, popularity_score,
           0.45 * cf_score + 0.35 * content_score + 0.20 * popularity_score AS raw
    FROM hybrid_parts
)
SELECT * EXCLUDE (raw),
       coalesce((raw - min(raw) OVER series) / nullif(max(raw) OVER series - min(raw) OVER series, 0), 0) AS score
FROM raw_scores
WINDOW series AS (PARTITION BY user_id)

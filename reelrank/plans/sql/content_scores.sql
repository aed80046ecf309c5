-- uses: score_grid, user_content_profiles, unit_content, favorite_shares
-- Scaled cosines between profiles and movies.
WITH profiles AS (
    SELECT user_id, feature, value / sqrt(sum(value * value) OVER (PARTITION BY user_id)) AS value
    FROM user_content_profiles
),
cosines AS (
    SELECT user_id, movie_id, sum(p.value * m.value) AS cosine
    FROM profiles p JOIN unit_content m USING (feature) GROUP BY ALL
),
raw_scores AS (
    SELECT user_id, movie_id, seen,
           if(user_id IN (SELECT user_id FROM favorite_shares), coalesce(cosine, 0), weighted_rating) AS raw
    FROM score_grid LEFT JOIN cosines USING (user_id, movie_id)
)
SELECT * EXCLUDE (raw),
       coalesce((raw - min(raw) OVER series) / nullif(max(raw) OVER series - min(raw) OVER series, 0), 0) AS score
FROM raw_scores
WINDOW series AS (PARTITION BY user_id)

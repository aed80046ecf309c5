-- uses: merge_rating_updates, movie_cosines, movie_popularity, recommend_item_cf
-- Item-based lists, made anew from frozen similarities for the users whose ratings changed.
WITH changed AS (SELECT DISTINCT user_id FROM merge_rating_updates WHERE outcome <> 'unchanged'),
liked AS (SELECT * FROM merge_rating_updates SEMI JOIN changed USING (user_id) WHERE rating >= 3.5),
means AS (
    SELECT user_id, movie_b AS movie_id, sum(similarity * rating) / (sum(abs(similarity)) + 1e-9) AS mean
    FROM liked JOIN movie_cosines ON movie_a = liked.movie_id GROUP BY user_id, movie_b
),
raw_scores AS (
    SELECT user_id, movie_id, if(user_id IN (SELECT user_id FROM liked), coalesce(mean, 0), weighted_rating) AS raw
    FROM (SELECT * FROM changed, movie_popularity) LEFT JOIN means USING (user_id, movie_id)
),
scaled AS (
    SELECT *,
           coalesce((raw - min(raw) OVER series) / nullif(max(raw) OVER series - min(raw) OVER series, 0), 0) AS score
    FROM raw_scores WINDOW series AS (PARTITION BY user_id)
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INTEGER AS rank,
       movie_id, score, true AS refreshed
FROM scaled ANTI JOIN merge_rating_updates USING (user_id, movie_id)
QUALIFY rank <= 10
UNION ALL
SELECT user_id, rank, movie_id, score, false FROM recommend_item_cf ANTI JOIN changed USING (user_id)

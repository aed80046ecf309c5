-- uses: centered_ratings
-- Each user's 200 most similar users.
WITH unit AS (
    SELECT user_id, movie_id, centered / sqrt(sum(centered * centered) OVER (PARTITION BY user_id)) AS value
    FROM centered_ratings WHERE centered <> 0
),
pairs AS (
    SELECT a.user_id, b.user_id AS neighbor_id, sum(a.value * b.value) AS similarity
    FROM unit a JOIN unit b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id
    GROUP BY ALL
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(similarity, 9) DESC, neighbor_id)::INTEGER AS rank,
       neighbor_id, similarity
FROM pairs WHERE round(similarity, 9) > 0
QUALIFY rank <= 200

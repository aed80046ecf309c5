-- uses: recommend_hybrid, holdout_split, content_cosines
-- Each hybrid list against its user's one held-out movie.
WITH spread AS (
    SELECT a.user_id, round(1 - avg(coalesce(similarity, 0)), 9) AS diversity
    FROM recommend_hybrid a
    JOIN recommend_hybrid b ON a.user_id = b.user_id AND a.rank < b.rank
    LEFT JOIN content_cosines c ON c.movie_id = a.movie_id AND c.similar_movie_id = b.movie_id
    GROUP BY a.user_id
)
SELECT user_id, (rank IS NOT NULL)::DOUBLE / 10 AS precision_at_k, (rank IS NOT NULL)::DOUBLE AS recall_at_k,
       (rank IS NOT NULL)::DOUBLE AS hit_rate_at_k, coalesce(1 / log2(rank + 1), 0) AS ndcg_at_k,
       coalesce(1 / rank, 0) AS average_precision, coalesce(1 / rank, 0) AS reciprocal_rank,
       coalesce(diversity, 0) AS diversity
FROM holdout_split LEFT JOIN recommend_hybrid USING (user_id, movie_id) LEFT JOIN spread USING (user_id)
WHERE split = 'test'

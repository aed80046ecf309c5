-- uses: served_ranks, usable_updates
-- Logged lists against later high ratings.
WITH relevant AS (SELECT DISTINCT user_id, movie_id, 1 AS hit FROM usable_updates WHERE rating >= 4),
marked AS (
    SELECT *, sum(hit) OVER (PARTITION BY recommender, user_id ORDER BY rank) AS hits_so_far
    FROM served_ranks LEFT JOIN relevant USING (user_id, movie_id)
)
SELECT recommender, user_id, relevant_count, count(hit) AS hits, count(hit) / 10 AS precision_at_k,
       count(hit) / relevant_count AS recall_at_k,
       coalesce(sum(hit / log2(rank + 1)), 0)
           / list_sum(list_transform(range(least(relevant_count, 10)), lambda i: 1 / log2(i + 2))) AS ndcg_at_k,
       coalesce(sum(hit * hits_so_far / rank), 0) / least(relevant_count, 10) AS average_precision,
       coalesce(max(hit / rank), 0) AS reciprocal_rank
FROM marked JOIN (SELECT user_id, count(*) AS relevant_count FROM relevant GROUP BY user_id) USING (user_id)
GROUP BY recommender, user_id, relevant_count

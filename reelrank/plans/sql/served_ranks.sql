-- The logged lists, repaired and cut to ten.
SELECT recommender, user_id, movie_id,
       row_number() OVER (PARTITION BY recommender, user_id ORDER BY min(slot), movie_id) AS rank
FROM served_lists WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
GROUP BY recommender, user_id, movie_id
QUALIFY rank <= 10

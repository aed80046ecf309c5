-- uses: recommend_hybrid
-- The genres of every hybrid list.
SELECT user_id, genre, count(*) AS occurrences
FROM (SELECT user_id, unnest(string_split(genres, '|')) AS genre FROM recommend_hybrid)
GROUP BY user_id, genre

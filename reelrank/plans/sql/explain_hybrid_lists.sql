-- uses: recommend_hybrid, movie_genres, train_ratings, movie_popularity
-- A reason for every movie of every hybrid list.
WITH user_genres AS (
    SELECT DISTINCT user_id, genre FROM train_ratings JOIN movie_genres USING (movie_id) WHERE rating >= 4
),
shared AS (
    SELECT user_id, movie_id, array_to_string(list(genre ORDER BY place)[1:3], ', ') AS shared
    FROM recommend_hybrid JOIN movie_genres USING (movie_id) JOIN user_genres USING (user_id, genre)
    GROUP BY user_id, movie_id
)
SELECT user_id, rank, movie_id,
       concat_ws(
           '; ',
           'genre overlap with your high-rated movies: ' || shared,
           if(rating_count > (SELECT median(rating_count) FROM movie_popularity),
              printf('popular and well-rated (%d ratings, avg %.2f)', rating_count, rating_mean), NULL),
           'hybrid score is mainly driven by ' || CASE
               WHEN round(cf_score, 9) >= round(greatest(content_score, h.popularity_score), 9) THEN 'cf'
               WHEN round(content_score, 9) >= round(h.popularity_score, 9) THEN 'content'
               ELSE 'popularity' END
       ) AS reason
FROM recommend_hybrid h JOIN movie_popularity USING (movie_id) LEFT JOIN shared USING (user_id, movie_id)

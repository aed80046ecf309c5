-- uses: train_ratings, clean_movies
-- Each user's twelve best-rated train movies.
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id)::INTEGER AS rank,
       movie_id, rating, title, genres
FROM train_ratings LEFT JOIN clean_movies USING (movie_id)
QUALIFY rank <= 12

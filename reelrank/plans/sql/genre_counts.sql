-- uses: movie_genres, catalog_movies
-- Movies per genre, in all and in the catalog.
SELECT genre, count(DISTINCT movie_id) AS movie_count,
       count(DISTINCT movie_id) FILTER (title IS NOT NULL) AS catalog_count
FROM movie_genres LEFT JOIN catalog_movies USING (movie_id)
GROUP BY genre

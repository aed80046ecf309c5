-- uses: movie_genres, catalog_movies
-- Genre indicators and the genre count.
WITH listed AS (SELECT * FROM movie_genres SEMI JOIN catalog_movies USING (movie_id))
SELECT DISTINCT movie_id, 'genre__' || genre AS feature, 1::DOUBLE AS value FROM listed
UNION ALL
SELECT movie_id, 'genre_count', count(*) FROM listed GROUP BY movie_id

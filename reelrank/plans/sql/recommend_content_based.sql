-- uses: content_scores, catalog_movies
-- The ten best unseen movies of every user.
SELECT user_id, rank, movie_id, title, genres, score
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INTEGER AS rank
    FROM content_scores WHERE NOT seen
    QUALIFY rank <= 10
)
JOIN catalog_movies USING (movie_id)

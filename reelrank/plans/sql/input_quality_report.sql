-- uses: clean_movies
-- Rows that cleaning drops, and rows that point at unknown movies.
WITH checked AS (
    SELECT 'ratings' AS table_name, user_id AS owner, movie_id,
           coalesce(user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating), false) AS usable
    FROM ratings
    UNION ALL SELECT 'movies', 0, movie_id, movie_id IS NOT NULL AND title IS NOT NULL FROM movies
    UNION ALL SELECT 'movie_tags', 0, movie_id, movie_id IS NOT NULL AND tag IS NOT NULL FROM movie_tags
    UNION ALL SELECT 'movie_links', 0, movie_id, movie_id IS NOT NULL FROM movie_links
),
issues (table_name, issue) AS (VALUES
    ('ratings', 'unusable'), ('ratings', 'superseded'), ('ratings', 'unknown_movie'),
    ('movies', 'unusable'), ('movies', 'superseded'),
    ('movie_tags', 'unusable'), ('movie_tags', 'unknown_movie'),
    ('movie_links', 'unusable'), ('movie_links', 'superseded'), ('movie_links', 'unknown_movie')
)
SELECT table_name, issue,
       CASE issue
           WHEN 'unusable' THEN count(*) FILTER (NOT usable)
           WHEN 'superseded' THEN count(*) FILTER (usable) - count(DISTINCT (owner, movie_id)) FILTER (usable)
           ELSE count(*) FILTER (usable AND title IS NULL)
       END AS row_count
FROM issues LEFT JOIN checked USING (table_name) LEFT JOIN clean_movies USING (movie_id)
GROUP BY table_name, issue

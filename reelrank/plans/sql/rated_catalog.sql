-- uses: catalog_movies, movie_tag_text
-- The catalog with its tag texts.
SELECT c.*, coalesce(t.tag_text, '') AS tag_text FROM catalog_movies c LEFT JOIN movie_tag_text t USING (movie_id)

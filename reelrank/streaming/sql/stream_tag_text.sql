-- uses: movie_tag_text
-- The stream ends where the batch job does.
SELECT * FROM movie_tag_text

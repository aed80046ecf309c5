-- uses: normalized_tags
-- Each movie's distinct tags as one text.
SELECT movie_id, coalesce(string_agg(tag, ' ' ORDER BY tag), '') AS tag_text, count(tag) AS tag_count
FROM (SELECT DISTINCT movie_id, nullif(tag, '') AS tag FROM normalized_tags WHERE movie_id IS NOT NULL)
GROUP BY movie_id

-- uses: normalized_tags
-- The twenty most used tags.
SELECT tag, count(*) AS tag_count, row_number() OVER (ORDER BY count(*) DESC, tag)::INTEGER AS rank
FROM normalized_tags WHERE tag <> ''
GROUP BY tag
QUALIFY rank <= 20

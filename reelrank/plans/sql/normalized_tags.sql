-- Every tag in lower case, without white space at its ends.
SELECT movie_id, regexp_replace(lower(tag), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS tag
FROM movie_tags
WHERE tag IS NOT NULL

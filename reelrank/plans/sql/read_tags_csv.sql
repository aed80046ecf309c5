-- uses: csv_fields
-- The accepted lines of every tags.csv.
SELECT line_id, folder, integers[1] AS user_id, integers[2] AS movie_id, texts[3] AS tag, integers[4] AS tagged_at
FROM csv_fields
WHERE file_name = 'tags.csv' AND readable AND len(texts) <= 4 AND integers[2] IS NOT NULL AND texts[3] IS NOT NULL
  AND (texts[1] IS NULL OR integers[1] IS NOT NULL) AND (texts[4] IS NULL OR integers[4] IS NOT NULL)

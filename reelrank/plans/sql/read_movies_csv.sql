-- uses: csv_fields
-- The accepted lines of every movies.csv.
SELECT line_id, folder, integers[1] AS movie_id, texts[2] AS title, texts[3] AS genres
FROM csv_fields
WHERE file_name = 'movies.csv' AND readable AND len(texts) <= 3 AND integers[1] IS NOT NULL AND texts[2] IS NOT NULL

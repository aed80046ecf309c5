-- uses: csv_fields
-- The accepted lines of every links.csv.
SELECT line_id, folder, integers[1] AS movie_id, integers[2] AS imdb_id, integers[3] AS tmdb_id
FROM csv_fields
WHERE file_name = 'links.csv' AND readable AND len(texts) <= 3 AND list_count(texts) = list_count(integers)

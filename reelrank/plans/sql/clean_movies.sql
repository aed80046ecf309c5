-- The first usable entry of each movie.
SELECT movie_id, title, coalesce(genres, '(no genres listed)') AS genres,
       try_cast(regexp_extract(title, '\(([0-9]{4})\)[\t-\r\x{85}\p{Z}]*$', 1) AS INTEGER) AS release_year,
       regexp_replace(title, '[\t-\r\x{85}\p{Z}]+\([0-9]{4}\)$', '') AS clean_title
FROM movies
WHERE movie_id IS NOT NULL AND title IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY entry_id) = 1

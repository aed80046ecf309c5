-- uses: csv_fields
-- The accepted lines of every ratings.csv.
SELECT line_id, folder, integers[1] AS user_id, integers[2] AS movie_id, try_cast(texts[3] AS DOUBLE) AS rating,
       if(has_time, integers[4], row_number() OVER (PARTITION BY folder ORDER BY line_id) - 1) AS rated_at
FROM csv_fields
WHERE file_name = 'ratings.csv' AND readable AND len(texts) <= if(has_time, 4, 3)
  AND integers[1] IS NOT NULL AND integers[2] IS NOT NULL
  AND regexp_full_match(texts[3], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *') AND isfinite(try_cast(texts[3] AS DOUBLE))
  AND (texts[4] IS NULL OR integers[4] IS NOT NULL)

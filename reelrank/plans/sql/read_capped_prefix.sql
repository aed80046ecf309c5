-- uses: csv_fields, read_ratings_csv, read_tags_csv
-- Accepted rows among the first 50,000 ratings lines and 5,000 tags lines of each folder.
SELECT line_id, folder, file_name, line_number, user_id, movie_id
FROM csv_fields
JOIN (
    SELECT line_id, user_id, movie_id FROM read_ratings_csv
    UNION ALL SELECT line_id, user_id, movie_id FROM read_tags_csv
) USING (line_id)
WHERE line_number <= if(file_name = 'ratings.csv', 50000, 5000)

-- uses: csv_fields, read_ratings_csv, read_movies_csv, read_tags_csv, read_links_csv
-- Lines loaded and quarantined per folder and required file.
WITH required AS (
    SELECT folder, unnest(['ratings.csv', 'movies.csv', 'tags.csv', 'links.csv']) AS file_name,
           list_has_all(found, ['ratings.csv', 'movies.csv', 'tags.csv', 'links.csv']) AS complete
    FROM (SELECT folder, list(DISTINCT file_name) AS found FROM csv_lines GROUP BY folder)
),
accepted AS (
    SELECT line_id FROM read_ratings_csv UNION ALL SELECT line_id FROM read_movies_csv
    UNION ALL SELECT line_id FROM read_tags_csv UNION ALL SELECT line_id FROM read_links_csv
)
SELECT folder, file_name, complete, count(f.line_id) AS data_lines,
       if(complete, count(a.line_id), 0) AS loaded_rows,
       if(complete, count(f.line_id) - count(a.line_id), 0) AS quarantined_rows
FROM required LEFT JOIN csv_fields f USING (folder, file_name) LEFT JOIN accepted a ON a.line_id = f.line_id
GROUP BY folder, file_name, complete

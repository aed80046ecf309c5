-- The data lines of every file with their fields; a line is readable if it is one RFC 4180 record.
WITH data_lines AS (
    SELECT *, contains(first_value(line_text) OVER file, 'timestamp') AS has_time
    FROM csv_lines
    WINDOW file AS (PARTITION BY folder, file_name ORDER BY line_id)
    QUALIFY row_number() OVER file > 1 AND line_text <> ''
),
texts AS (
    SELECT line_id, folder, file_name, has_time,
           row_number() OVER (PARTITION BY folder, file_name ORDER BY line_id) AS line_number,
           regexp_full_match(',' || line_text, '(,("([^"\r\n]|"")*"|[^",\r\n]*))+') AS readable,
           list_transform(
               regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1),
               lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
           ) AS texts
    FROM data_lines
)
SELECT *,
       list_transform(texts, lambda f: if(regexp_full_match(f, ' *[+-]?[0-9]+ *'), try_cast(f AS BIGINT), NULL))
           AS integers
FROM texts

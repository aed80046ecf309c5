-- uses: rating_matrix_cells
-- The first 50 by 50 cells.
WITH users AS (
    SELECT user_id, (row_number() OVER (ORDER BY user_id) - 1)::INTEGER AS row_index
    FROM rating_matrix_cells GROUP BY user_id QUALIFY row_index < 50
),
rated AS (
    SELECT movie_id, (row_number() OVER (ORDER BY movie_id) - 1)::INTEGER AS column_index
    FROM rating_matrix_cells GROUP BY movie_id QUALIFY column_index < 50
)
SELECT user_id, movie_id, row_index, column_index, coalesce(rating, 0) AS rating
FROM (SELECT * FROM users, rated) LEFT JOIN rating_matrix_cells USING (user_id, movie_id)

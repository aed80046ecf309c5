-- uses: usable_ratings, usable_updates, clean_ratings
-- Both tables cleaned together, and what that did to each pair.
WITH merged AS (
    SELECT * FROM (SELECT * FROM usable_ratings UNION ALL SELECT * EXCLUDE (received_at) FROM usable_updates)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS FIRST, rating DESC) = 1
)
SELECT m.*,
       CASE WHEN c.rating IS NULL THEN 'inserted'
            WHEN c.rating = m.rating AND c.rated_at IS NOT DISTINCT FROM m.rated_at THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM merged m LEFT JOIN clean_ratings c USING (user_id, movie_id)
